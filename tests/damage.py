"""Inject edge-case values and duplicates into a table within its constraints. All injected values are synthetic."""

import random

from tests.support import NAN

# Non-nullable columns by table.
NON_NULL_COLUMNS = {
    "gas_market": "hub_id trade_date loaded_at",
    "landing_files": "file_path arrived_at file_bytes",
    "player_ratings": "player_id",
    "health_survey": "respondent_id state_code survey_year",
    "house_prices": "house_id",
    "model_scores": "case_id model_name data_split scored_at",
    "fetched_pages": "page_id crawler url fetched_at",
    "shop_sites": "site_id site_host site_kind business_name block_selector quantity_markers price_required own_link",
    "deal_keywords": "category keyword",
    "scraped_offers": "offer_id source_url scraped_at",
    "grey_images": "image_id",
    "matrix_rows": "pair_id operand row_no",
    "documents": "doc_id",
    "pages": "page_id",
}
TABLES_ALLOWING_DUPLICATES = (
    "gas_market",
    "house_prices",
    "model_scores",
    "scraped_offers",
    "matrix_rows",
)
EDGE_CASE_VALUES = {
    float: [None, NAN, 0.0, -0.0, -2.5],
    int: [None, 0, -1],
    str: [None, "", " ", " a.b `c` <d>&　\n", "\U0001f969 steak in é", "1e2", "-.5"],
    list: [None, [], [None]],
}


def corrupt_rows(table_name: str, rows: list[dict]) -> list[dict]:
    rng = random.Random(table_name)
    non_null_columns = NON_NULL_COLUMNS[table_name].split()
    rows = list({repr(row): row for row in rows}.values())
    for row in rows:
        candidate_columns = [
            column
            for column, value in row.items()
            if column not in non_null_columns and value is not None
        ]
        if candidate_columns and rng.random() < 0.2:
            column = rng.choice(candidate_columns)
            row[column] = rng.choice(EDGE_CASE_VALUES[type(row[column])])
    if table_name in TABLES_ALLOWING_DUPLICATES:
        rows = (
            rows
            + rng.choices(rows, k=len(rows) // 10)
            + [rows[len(rows) // 2]] * (len(rows) // 2)
        )
    rng.shuffle(rows)
    return rows
