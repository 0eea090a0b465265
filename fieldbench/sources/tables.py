"""Input table schemas and a reader that maps CSV columns onto them.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single file or a directory of files.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from fieldbench.sources.large_csv import CsvFile

GAS_MEASURES = (
    "spot_price contract_1_price contract_2_price storage_bcf "
    "hdd_north hdd_south hdd_east hdd_west cdd_north cdd_south cdd_east cdd_west"
).split()

PLAYER_SKILLS = (
    "crossing finishing short_passing dribbling long_passing ball_control acceleration sprint_speed agility "
    "stamina volleys fk_accuracy reactions balance shot_power strength long_shots aggression interceptions"
).split()

# The health label and the survey answers that would leak it.
HEALTH_OUTCOMES = "rfhlth genhlth poorhlth physhlth menthlth painact2 qlmentl2 qlstres2 qlhlth2 hlthpln1".split()

HEALTH_ANSWERS = (
    "age_years sex_code marital education employment income_group household_adults household_children "
    "owns_home uses_internet height_cm weight_kg bmi has_doctor cost_barrier last_checkup high_bp "
    "bp_medicine high_cholesterol heart_attack stroke lung_disease arthritis depression kidney_disease "
    "asthma_ever asthma_now diabetes diabetes_age limited_activity walking_trouble uses_equipment pregnant "
    "smoked_ever smokes_now drinks_alcohol drinks_per_week fruit_per_week exercises exercise_minutes "
    "sleep_hours seatbelt_use flu_shot caregiver retired_question form_version sample_weight"
).split()


def _build_columns_ddl(column_names: Sequence[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in column_names)


SCHEMAS = {
    "gas_market": f"""
        hub_id bigint, trade_date date, loaded_at timestamp_ntz, {_build_columns_ddl(GAS_MEASURES, "double")},
        day_of_week int, day_of_year int, cal_month int, cal_quarter int, cal_year int""",
    "landing_files": "file_path string, arrived_at timestamp_ntz, file_bytes binary",
    "player_ratings": f"""
        player_id bigint, player_name string, overall int, {_build_columns_ddl(PLAYER_SKILLS, "int")},
        weak_foot int, preferred_foot string, field_position string, body_type string, nationality string""",
    "health_survey": f"""
        respondent_id bigint, state_code int, interview_date string, interviewer_note string,
        survey_year int, {_build_columns_ddl(HEALTH_OUTCOMES + HEALTH_ANSWERS, "double")}""",
    "house_prices": """
        house_id bigint, district string, transaction_date double, house_age double, station_distance double,
        store_count int, latitude double, longitude double, unit_price double""",
    "model_scores": """
        case_id bigint, model_name string, data_split string, true_label int, probability double,
        scored_at timestamp_ntz""",
    "fetched_pages": """
        page_id bigint, crawler string, site_id bigint, url string, fetched_at timestamp_ntz,
        http_status int, html string""",
    "shop_sites": """
        site_id bigint, site_host string, business_name string, site_kind string, home_town string,
        block_selector string, name_selector string, name_marker string, price_selector string,
        quantity_markers array<string>, price_required boolean, own_link boolean""",
    "deal_keywords": "category string, keyword string",
    "scraped_offers": """
        offer_id bigint, site_id bigint, business_name string, product_name string, price_text string,
        quantity_text string, delivery_cost double, product_url string, source_url string,
        scraped_at timestamp_ntz""",
    "grey_images": "image_id bigint, height int, width int, pixels array<int>",
    "matrix_rows": "pair_id bigint, operand string, row_no bigint, cells array<double>",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_csv_table(
    spark: SparkSession, path: str, table_name: str, header_aliases: Mapping[str, str]
) -> DataFrame:
    """Read a CSV file or directory using the schema of ``table_name``. Values that fail to cast become null.

    Columns are matched by name or by their entry in ``header_aliases``, ignoring case, spaces and underscores.
    """

    def normalise_header(header: str) -> str:
        return re.sub(r"[\W_]", "", header).lower()

    csv = CsvFile.read(spark, path)
    positions = {
        normalise_header(header): position
        for position, header in enumerate(csv.headings)
    }
    columns = []
    for field in StructType.fromDDL(SCHEMAS[table_name]):
        position = positions.get(
            normalise_header(field.name),
            positions.get(normalise_header(header_aliases.get(field.name, field.name))),
        )
        if position is None:
            raise ValueError(f"{path} has no column {field.name}.")
        is_integral = isinstance(field.dataType, IntegralType)
        # Tools that store nullable integers as floats write 84 as 84.0.
        value = (
            F.regexp_replace(csv.field(position), r"\.0*\z", "")
            if is_integral
            else csv.field(position)
        )
        columns.append(value.try_cast(field.dataType).alias(field.name))
    return csv.records.select(*columns)
