"""Tests for the page and offer jobs. All pages, shops and reviews in this module are synthetic."""

import csv
import datetime
import re
from collections import Counter, defaultdict

from fieldbench.operators import deals
from fieldbench.operators.extraction import (
    extract_articles,
    extract_shops,
    flatten_products,
)
from fieldbench.plans import crawl, offers, pages, reviews
from fieldbench.plans.offers_sql import CATEGORISED_DEALS_SQL
from fieldbench.sources.pages import read_saved_pages
from fieldbench.sources.tables import SCHEMAS
from fieldbench.streaming.incremental import review_stream_export
from tests import naive_scraper as naive
from tests.support import (
    assert_rows_equal,
    append_to_tables,
    run_sql,
    read_parquet_rows,
    collect_stream,
    read_table_rows,
    collect_tuples,
)

NOON = datetime.datetime(2024, 3, 5, 12)


def make_fetch_row(
    page_id, crawler, html, url="https://stories.example/a", **overrides
):
    defaults = {"fetched_at": NOON, "http_status": 200}
    return {
        "page_id": page_id,
        "crawler": crawler,
        "url": url,
        "html": html,
        **defaults,
        **overrides,
    }


def make_site_row(site_id, **overrides):
    rules = {
        "block_selector": "div.card, section",
        "name_selector": "h2",
        "quantity_markers": ["lb", "g"],
    }
    metadata = {
        "site_host": "shop.example",
        "business_name": "Shop",
        "site_kind": "meat",
    }
    return {
        "site_id": site_id,
        "price_required": False,
        "own_link": False,
        **rules,
        **metadata,
        **overrides,
    }


def read_usable_fetches(data_dir, crawler) -> list[dict]:
    rows = sorted(
        read_table_rows(data_dir, "fetched_pages"),
        key=lambda row: (row["fetched_at"], row["page_id"]),
    )
    responses = [
        row
        for row in rows
        if row["crawler"] == crawler and row["http_status"] is not None
    ]
    return [row for row in responses if row["http_status"] < 400 and row["html"]]


def read_csv_folder(directory) -> tuple[set, list]:
    headers, rows = set(), []
    for part_file in directory.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            header, *records = map(tuple, csv.reader(file))
        headers.add(header)
        rows += records
    return headers, rows


def test_products_and_daily_deals_match_reference(spark, data, tmp_path):
    sites = {row["site_id"]: row for row in read_table_rows(data, "shop_sites")}
    shop_pages = [
        page for page in read_usable_fetches(data, "shop") if page["site_id"] in sites
    ]
    products = [
        (p, item)
        for p in shop_pages
        for item in naive.extract_products(p["url"], p["html"], sites[p["site_id"]])
    ]
    assert_rows_equal(
        offers.shop_product_extract(spark, data),
        [(page["page_id"], *item) for page, item in products],
    )

    deals_by_key = defaultdict(list)
    keywords = read_table_rows(data, "deal_keywords")
    for page, (block_no, site_id, name, price, quantity, link) in products:
        shop = sites[site_id]["business_name"]
        deal = (
            page["page_id"],
            block_no,
            shop,
            name,
            price,
            quantity,
            price / quantity,
            0.0,
            price,
            link,
            page["url"],
        )
        for category in {
            k["category"] for k in keywords if k["keyword"] in f"{name}\n{shop}".lower()
        }:
            deals_by_key[page["fetched_at"].date(), category].append(deal)
    cheapest = {
        key: sorted(group, key=lambda deal: deal[6])[:30]
        for key, group in deals_by_key.items()
    }
    expected = [
        (*key, rank, *deal)
        for key in cheapest
        for rank, deal in enumerate(cheapest[key], 1)
    ]
    assert_rows_equal(offers.deal_finder(spark, data, str(tmp_path)), expected)
    reports = [
        naive.parse_html(path.read_text("utf-8"))
        for path in tmp_path.glob("reports/run_date=*/report.html")
    ]
    assert sum(len(report.all("td")) for report in reports) == 9 * len(expected)


def test_streaming_product_extraction_matches_batch(spark, damaged_data):
    def extract_products(fetches_df):
        sites_df = spark.read.schema(SCHEMAS["shop_sites"]).parquet(
            f"{damaged_data}/shop_sites.parquet"
        )
        return flatten_products(extract_shops(fetches_df, sites_df))

    reader = spark.readStream.schema(SCHEMAS["fetched_pages"]).option(
        "maxFilesPerTrigger", 1
    )
    streamed_rows = collect_stream(
        extract_products(reader.parquet(f"{damaged_data}/fetched_pages.parquet"))
    )
    assert streamed_rows
    batch_df = spark.read.schema(SCHEMAS["fetched_pages"]).parquet(
        f"{damaged_data}/fetched_pages.parquet"
    )
    assert_rows_equal(extract_products(batch_df), streamed_rows)


def test_product_extraction_handles_html_edge_cases(spark, tmp_path):
    html = """<!-- <section><h2>hidden</h2></section> --><script>"<section><h2>x</h2>"</script>
        <SECTION><h2> Rib <i>eye&nbsp;</i> steak </h2><a>no address</a><a href="/later">2 lb</a>$1,200.50</SECTION>
        <div class="cards"><h2>near miss</h2></div></span><section>no name $3</section>
        <div class="wide card"><h2></h2><section><h2>Inner</h2><a href="/p?a=1&amp;b">0 lb</a> From $5"""
    data = append_to_tables(
        tmp_path,
        shop_sites=[
            make_site_row(1, own_link=True),
            make_site_row(
                2, name_selector=None, name_marker="NAME", price_required=True
            ),
        ],
        fetched_pages=[
            make_fetch_row(i, "shop", html, "page", site_id=i) for i in (1, 2, 3)
        ],
    )
    expected = [
        (1, 1, 1, "Ribeyesteak", 1200.5, 2.0, "page"),
        (1, 3, 1, "", 0.0, 1.0, "/p?a=1&b"),
        (1, 4, 1, "Inner", 0.0, 1.0, "/p?a=1&b"),
        (2, 2, 2, "no name $3", 0.0, 1.0, "page"),
    ]
    assert_rows_equal(offers.shop_product_extract(spark, data), expected)


def test_url_query_parameters_are_not_decoded_as_html_entities(spark, tmp_path):
    html = '<section><h2>A</h2><a href="/p?id=1&currency=CAD&region=on&copy=1&amp;x=&#65;&lt;&reg">'
    data = append_to_tables(
        tmp_path,
        shop_sites=[make_site_row(1, own_link=True)],
        fetched_pages=[make_fetch_row(1, "shop", html, site_id=1)],
    )
    (product,) = offers.shop_product_extract(spark, data).collect()
    assert product.product_url == "/p?id=1&currency=CAD&region=on&copy=1&x=A<®"


def test_deal_finder_filters_sites_by_flag_and_reports_failures(spark, tmp_path):
    html = "<section><h2>Steak &lt;b&gt;</h2>$4</section>"
    data = append_to_tables(
        tmp_path / "data",
        shop_sites=[make_site_row(1), make_site_row(2, site_kind="coffee")],
        deal_keywords=[
            {"category": "meat", "keyword": "steak"},
            {"category": "coffee", "keyword": "espresso"},
        ],
        fetched_pages=[
            make_fetch_row(1, "shop", html, site_id=1),
            make_fetch_row(2, "shop", html, site_id=2),
            make_fetch_row(3, "shop", "<p>closed</p>", site_id=2),
            make_fetch_row(4, "shop", html, site_id=2, http_status=503),
        ],
    )
    assert collect_tuples(
        offers.deal_finder(spark, data, meat_only=True).select("category", "page_id")
    ) == [("meat", 1)]
    deals_df = offers.deal_finder(spark, data, str(tmp_path), coffee_only=True)
    assert collect_tuples(deals_df.select("category", "page_id")) == [("meat", 2)]
    assert [
        row["page_id"] for row in read_parquet_rows(tmp_path / "pages_without_blocks")
    ] == [3]
    assert [
        (row["page_id"], row["outcome"])
        for row in read_parquet_rows(tmp_path / "failed_fetches")
    ] == [(4, "http_error")]
    report = (tmp_path / "reports" / "run_date=2024-03-05" / "report.html").read_text(
        "utf-8"
    )
    assert (
        f"<h2>coffee</h2>{deals.NO_DEALS_HTML}" in report
        and "<td>Steak &lt;b&gt;</td>" in report
    )


def test_site_report_html_matches_expected_deals(spark, data, tmp_path):
    columns, rows = run_sql(
        data, f"{CATEGORISED_DEALS_SQL} ORDER BY unit_price, scraped_at, offer_id"
    )
    deals_by_key = defaultdict(list)
    for deal in (dict(zip(columns, row)) for row in rows):
        deals_by_key[deal["site_id"], deal["category"]].append(deal)

    sections = offers.offer_site_reports(spark, data, str(tmp_path)).collect()
    assert len(sections) == 2 * len(read_table_rows(data, "shop_sites"))
    for section in sections:
        expected_deals, report = deals_by_key[section.site_id, section.category][
            :30
        ], naive.parse_html(section.report_html)
        assert (section.n_deals, section.offer_ids) == (
            len(expected_deals),
            [deal["offer_id"] for deal in expected_deals],
        )
        assert (deals.NO_DEALS_HTML in section.report_html) == (not expected_deals)
        for deal, row in zip(expected_deals, report.all("tr")[1:], strict=True):
            amounts = [
                deal[name] or 0
                for name in ("price", "unit_price", "delivery_cost", "total_cost")
            ]
            price, *costs = (f"${amount:.2f}" for amount in amounts)
            expected_cells = [
                deal["business_name"] or "",
                deal["product_name"] or "",
                price,
                str(deal["quantity"]),
                *costs,
            ]
            assert ["".join(cell.texts()) for cell in row.all("td")] == [
                *expected_cells,
                "Product",
                "Site",
            ]
            assert [link.attrs["href"] for link in row.all("a")] == [
                deal["product_url"] or "",
                deal["source_url"],
            ]
        assert section.report_html in (
            tmp_path / f"reports/site_id={section.site_id}/report.html"
        ).read_text("utf-8")


def test_categories_are_unchanged_when_keywords_exceed_inline_limit(
    spark, data, like_a_cluster
):
    offers_df = spark.read.schema(SCHEMAS["scraped_offers"]).parquet(
        f"{data}/scraped_offers.parquet"
    )
    deals_df = offers.offers_to_deals(offers_df)
    keywords_df = spark.read.schema(SCHEMAS["deal_keywords"]).parquet(
        f"{data}/deal_keywords.parquet"
    )
    assert deals_df.count() > deals_df.distinct().count()
    assert_rows_equal(
        deals.categorise_deals(deals_df, keywords_df, inline_limit=3),
        collect_tuples(deals.categorise_deals(deals_df, keywords_df)),
    )


def test_name_transforms_match_python_string_methods(spark, sample_data, tmp_path):
    edge_cases = ["straße ßin ǆ", " ! inin ! ", "", "É" * 41]
    rows = read_table_rows(sample_data, "scraped_offers")
    rows += [{"offer_id": -n, "product_name": x} for n, x in enumerate(edge_cases, 1)]
    expected = {
        (
            row["offer_id"],
            name.upper(),
            name.lower(),
            " ".join(word[:1].upper() + word[1:].lower() for word in name.split(" ")),
            "".join(char.swapcase() if char.isascii() else char for char in name),
            name.strip(" !"),
            name.replace("in", "out"),
            name.replace("in", "out", 1),
            name.ljust(40),
            f"{name}\n{'=' * len(name)}",
        )
        for row in rows
        if (name := row["product_name"]) is not None
    }
    assert_rows_equal(
        offers.offer_name_transforms(
            spark, append_to_tables(tmp_path, scraped_offers=rows)
        ),
        expected,
    )


def test_review_extraction_and_export_match_reference(spark, data, tmp_path):
    review_pages = read_usable_fetches(data, "review")
    expected_businesses = [
        (page["page_id"], page["url"], *naive.extract_business(page["html"]))
        for page in review_pages
    ]
    assert_rows_equal(reviews.review_business_extract(spark, data), expected_businesses)
    expected_reviews = [
        (page["page_id"], *review)
        for page in review_pages
        for review in naive.extract_reviews(page["html"])
    ]
    assert_rows_equal(reviews.review_extract(spark, data), expected_reviews)

    expected_export = [
        (page["page_id"], review_no, *naive.extract_business(page["html"]), *review)
        for page in review_pages
        for review_no, *review in list(naive.extract_reviews(page["html"]))
        or [(0, "", "", "")]
    ]
    assert_rows_equal(
        reviews.review_csv_export(spark, data, str(tmp_path)), expected_export
    )
    assert_rows_equal(
        review_stream_export(spark, data), [row for row in expected_export if row[1]]
    )
    headers, csv_rows = read_csv_folder(tmp_path / "reviews")
    assert headers == {
        ("Restaurant_Name", "Total_Reviews", "Review_Text", "Reviewer", "Rating")
    }
    assert sorted(csv_rows) == sorted(
        tuple(map(str, row[2:])) for row in expected_export
    )
    n_fetches = sum(
        row["crawler"] == "review" for row in read_table_rows(data, "fetched_pages")
    )
    assert len(read_parquet_rows(tmp_path / "failed_fetches")) == n_fetches - len(
        review_pages
    )


def test_rating_summary_uses_latest_page_per_url(spark, data):
    expected = []
    for url, html in {
        page["url"]: page["html"] for page in read_usable_fetches(data, "review")
    }.items():
        distinct_reviews = {
            (text, rating) for _, text, _, rating in naive.extract_reviews(html)
        }
        ratings = [
            float(rating)
            for _, rating in distinct_reviews
            if rating.replace(".", "", 1).isdigit()
        ]
        summary = (
            (sum(ratings) / len(ratings), min(ratings), max(ratings))
            if ratings
            else (None,) * 3
        )
        expected.append(
            (
                url,
                *naive.extract_business(html),
                len(distinct_reviews),
                len(ratings),
                *summary,
            )
        )
    assert_rows_equal(reviews.review_rating_summary(spark, data), expected)


def test_review_fallbacks_limit_and_csv_quoting(spark, tmp_path):
    special_text = 'a "b", \\"c\\ é'
    blocks = [
        f'<p lang="en">{special_text}</p><meta itemprop="ratingValue" content=" 4\n5 ">',
        f'<p lang="en"> </p><p>{"x" * 60}</p>',
        f'<p>{"y" * 50}</p><p>{"z" * 51}</p><a class="an-user">A&nbsp; B</a>'
        '<div class="rating" title="1 of 3.5STARS"></div>',
        '<p class="review-content">c</p>'
        '<div class="rating" title="good"><i aria-label="Star level 2.0 of 5"></i></div>',
        *['<p lang="en">more</p>'] * 8,
    ]
    head = '<meta property="og:title" content=" Caf&#233;  X"><h1 class="biz-page-title"> </h1>'
    html = f'{head}<span class="review-count">{"9" * 20}</span>'
    html += "".join(f'<div class="review">{b}</div>' for b in blocks)
    data = append_to_tables(
        tmp_path / "data", fetched_pages=[make_fetch_row(1, "review", html)]
    )
    expected_reviews = [
        (1, special_text, "", " 4\n5 "),
        (3, "z" * 51, "A B", "3.5"),
        (4, "c", "", "2.0"),
    ]
    expected_reviews += [(review_no, "more", "", "") for review_no in range(5, 11)]
    expected = [
        (1, review_no, "Café X", 0, *rest) for review_no, *rest in expected_reviews
    ]
    assert_rows_equal(reviews.review_csv_export(spark, data, str(tmp_path)), expected)
    assert_rows_equal(
        review_stream_export(spark, data, str(tmp_path / "stream")), expected
    )
    assert read_csv_folder(tmp_path / "stream" / "reviews") == read_csv_folder(
        tmp_path / "reviews"
    )
    assert sorted(read_csv_folder(tmp_path / "reviews")[1]) == sorted(
        tuple(map(str, row[2:])) for row in expected
    )


def test_article_archive_matches_reference(spark, data):
    allowed_prefixes = tuple(
        f"{scheme}://{host}/"
        for scheme in ("http", "https")
        for host in pages.ARTICLE_HOSTS
    )
    latest_pages = {
        page["url"]: page
        for page in read_usable_fetches(data, "article")
        if page["url"].startswith(allowed_prefixes)
    }
    expected = [
        (url, p["page_id"], url.split("/")[-1], *naive.extract_article(url, p["html"]))
        for url, p in latest_pages.items()
    ]
    assert_rows_equal(pages.article_archive(spark, data), expected)


def test_web_page_articles_returns_one_article_per_page(spark, data, tmp_path):
    rows_with_nulls = [
        {"page_id": -1, "url": None, "html": "<p>kept"},
        {"page_id": -2, "url": "a", "html": None},
    ]
    rows = read_table_rows(data, "pages") + rows_with_nulls
    expected = [
        (
            row["page_id"],
            row["url"],
            *naive.extract_article(row["url"] or "", row["html"] or ""),
        )
        for row in rows
    ]
    assert_rows_equal(
        pages.web_page_articles(spark, append_to_tables(tmp_path, pages=rows)), expected
    )


def test_article_extraction_handles_unclosed_paragraphs(spark, tmp_path):
    html = "<div><P>one<br>1 < 2<p>two<!-- <p>no --><![if x]><script>'<p>'</script></div>outside<p></p><p>&lt;cut"
    (tmp_path / "saved page.html").write_text(html)
    (tmp_path / "notes.txt").write_text(html)
    expected = "url: saved page.html\n\none1 < 2\n\ntwo\n\n\n\n<cut\n\n"
    assert collect_tuples(extract_articles(read_saved_pages(spark, str(tmp_path)))) == [
        ("saved page.html", 4, expected)
    ]


def test_article_archive_keeps_latest_version_across_runs(spark, tmp_path):
    url_a, url_b, url_c = (f"https://stories.example/{name}/same?x=1" for name in "abc")
    one_day = datetime.timedelta(days=1)
    archive_dir = str(tmp_path / "archive")
    first_batch = [
        make_fetch_row(page_id, "article", "<p>first</p>", url)
        for page_id, url in enumerate([url_a, url_b, url_c])
    ]
    pages.article_archive(
        spark,
        append_to_tables(tmp_path / "monday", fetched_pages=first_batch),
        archive_dir,
    )
    second_batch = [
        make_fetch_row(10, "article", "<p>newer</p>", url_a, fetched_at=NOON + one_day),
        make_fetch_row(11, "article", "<p>older</p>", url_b, fetched_at=NOON - one_day),
        make_fetch_row(
            12, "article", None, url_c, fetched_at=NOON + one_day, http_status=None
        ),
        make_fetch_row(
            13, "article", "<p>look-alike</p>", "https://stories.example.net/a"
        ),
    ]
    data = append_to_tables(tmp_path / "tuesday", fetched_pages=second_batch)
    latest_versions = [(url_a, 10, "newer"), (url_b, 1, "first"), (url_c, 2, "first")]
    expected = [
        (url, page_id, "same?x=1", 1, f"url: {url}\n\n{text}\n\n")
        for url, page_id, text in latest_versions
    ]
    for _ in range(2):
        assert_rows_equal(pages.article_archive(spark, data, archive_dir), expected)
    runs = list((tmp_path / "archive" / "runs").iterdir())
    assert [
        row["url"] for run in runs for row in read_parquet_rows(run / "rejected_urls")
    ] == [second_batch[3]["url"]] * 2
    assert [
        row["outcome"]
        for run in runs
        for row in read_parquet_rows(run / "failed_fetches")
    ] == ["no_response"] * 2


def test_crawl_harvest_reports_outcome_for_every_page(spark, data, tmp_path):
    sites = {row["site_id"]: row for row in read_table_rows(data, "shop_sites")}
    keywords = read_table_rows(data, "deal_keywords")
    n_records = {}
    deals_by_category = defaultdict(list)
    latest_page_ids = {}
    for page in (
        page for page in read_usable_fetches(data, "shop") if page["site_id"] in sites
    ):
        products = list(
            naive.extract_products(page["url"], page["html"], sites[page["site_id"]])
        )
        n_records[page["page_id"]] = len(products)
        for block_no, site_id, name, price, quantity, _ in products:
            search_text = f"{name}\n{sites[site_id]['business_name']}".lower()
            for category in {
                row["category"] for row in keywords if row["keyword"] in search_text
            }:
                deals_by_category[category].append(
                    (price / quantity, page["page_id"], block_no)
                )
    published_keys = {
        deal[1:]
        for group in deals_by_category.values()
        for deal in sorted(group, key=lambda deal: deal[0])[:30]
    }
    n_published = Counter(page_id for page_id, _ in published_keys)
    for page in read_usable_fetches(data, "review"):
        n_records[page["page_id"]] = n_published[page["page_id"]] = len(
            list(naive.extract_reviews(page["html"]))
        )
    for page in read_usable_fetches(data, "article"):
        if re.match(r"https?://(stories|archive)\.example/", page["url"]):
            n_records[page["page_id"]], latest_page_ids[page["url"]] = (
                naive.extract_article("", page["html"])[0],
                page["page_id"],
            )
    n_published.update(
        {page_id: n_records[page_id] for page_id in latest_page_ids.values()}
    )

    def build_audit_row(page: dict) -> tuple:
        n_extracted = n_records.get(page["page_id"])
        has_failed = (
            page["http_status"] is None
            or page["http_status"] >= 400
            or not page["html"]
        )
        outcome = (
            "failed"
            if has_failed
            else {None: "rejected", 0: "no_records"}.get(n_extracted, "extracted")
        )
        return (
            page["page_id"],
            page["crawler"],
            page["url"],
            outcome,
            n_extracted or 0,
            n_published[page["page_id"]],
        )

    assert_rows_equal(
        crawl.crawl_harvest(spark, data, str(tmp_path)),
        map(build_audit_row, read_table_rows(data, "fetched_pages")),
    )
    assert {
        row["url"]: row["page_id"] for row in read_parquet_rows(tmp_path / "articles")
    } == latest_page_ids


def test_crawl_harvest_processes_saved_pages(spark, tmp_path):
    html_by_path = {
        "shop/shop.example/index.html": "<section><h2>Steak</h2>$4</section>",
        "shop/other.example/index.html": "<section><h2>Steak</h2>$3</section>",
        "review/diners.example/a": '<div class="review"><p lang="en">Fine.</p></div>',
        "article/stories.example/a/b.html": "<p>one<p>two",
    }
    for path, html in html_by_path.items():
        (tmp_path / "saved" / path).parent.mkdir(parents=True)
        (tmp_path / "saved" / path).write_text(html)
    data = append_to_tables(
        tmp_path / "in",
        shop_sites=[make_site_row(1)],
        deal_keywords=[{"category": "meat", "keyword": "steak"}],
    )
    audit_df = crawl.crawl_harvest(
        spark,
        data,
        str(tmp_path),
        str(tmp_path / "saved"),
        as_of="2024-03-05T13:00+01:00",
    )
    expected = [
        ("extracted", 1, 1),
        ("rejected", 0, 0),
        ("extracted", 1, 1),
        ("extracted", 2, 2),
    ]
    page_keys = [
        (crawler, f"https://{rest}")
        for crawler, _, rest in (path.partition("/") for path in html_by_path)
    ]
    assert_rows_equal(
        audit_df.drop("page_id"),
        [key + outcome for key, outcome in zip(page_keys, expected)],
    )
    report = naive.parse_html((tmp_path / "deals" / "report.html").read_text("utf-8"))
    assert len(report.all("td")) == 9
    assert (
        "".join(report.texts()).strip().endswith("Generated at 2024-03-05 12:00:00 UTC")
    )
    assert read_csv_folder(tmp_path / "reviews") == (
        {tuple(reviews.CSV_HEADERS.values())},
        [("", "0", "Fine.", "", "")],
    )
