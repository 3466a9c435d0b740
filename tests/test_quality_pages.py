from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from larder.operators import quality
from larder.plans import extract
from larder.sources import api_pages
from larder.sources.state import State
from larder.plans.quality import SILVER_QUALITY_TESTS_SQL, quality_failures, silver_quality_tests
from tests.oracle import assert_same, duck

PAGE_SCHEMA = "page_id bigint, run_id bigint, page_no bigint, fetched_at timestamp, http_status int, body string"
T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _page(run, no, products, status=200, page_id=None):
    body = None if products is None else '{"products":[' + ",".join(products) + "]}"
    return (page_id if page_id is not None else run * 100 + no, run, no, T0, status, body)


def _products(start, count):
    return [f'{{"code":"{i}","product_name":"p{i}"}}' for i in range(start, start + count)]


def test_pages_stop_at_empty_page(spark):
    pages = spark.createDataFrame([_page(1, 1, _products(0, 100)), _page(1, 2, []),
                                   _page(1, 3, _products(100, 100))], PAGE_SCHEMA)
    kept = api_pages.scan_api_pages(pages, limit=1000)
    assert kept.count() == 100


def test_pages_stop_at_failure_gap_and_limit(spark):
    rows = [_page(1, 1, _products(0, 100)), _page(1, 2, None, status=503), _page(1, 3, _products(200, 100)),
            _page(2, 1, _products(300, 100)), _page(2, 3, _products(400, 100)),
            _page(3, 1, _products(500, 100)), _page(3, 2, _products(600, 100))]
    pages = spark.createDataFrame(rows, PAGE_SCHEMA)
    kept = api_pages.scan_api_pages(pages, limit=150)
    per_run = {r.run_id: r.n for r in kept.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per_run == {1: 100, 2: 100, 3: 150}


def test_extract_last_product_wins_and_counts_repeats(spark):
    # Made-up landed pages: the same code twice, one product without a code.
    products = ['{"code":"A","product_name":"first"}', '{"product_name":"no code"}',
                '{"code":"A","product_name":"second","countries_tags":null}']
    pages = spark.createDataFrame([_page(1, 1, products)], PAGE_SCHEMA)
    bronze = spark.createDataFrame([("A", "old", "B1", None, None, None, "x", "{}", T0)],
                                   "code string, product_name string, brands string, countries_tags array<string>, "
                                   "stores_tags array<string>, ingredients_text string, categories string, "
                                   "data string, imported_at timestamp")
    result = extract.run_extract(bronze, pages, T0, limit=1000)
    assert result.saved == 2
    row = spark.read.parquet(result.bronze_path).first()
    assert (row.product_name, row.brands, row.categories, row.countries_tags, row.stores_tags) == \
        ("second", None, None, None, [])


def test_full_refresh_refuses_empty(spark):
    pages = spark.createDataFrame([_page(1, 1, [])], PAGE_SCHEMA)
    log = spark.createDataFrame([], "sync_id bigint, last_sync timestamp, records_processed bigint, "
                                    "records_inserted bigint, records_updated bigint, status string, "
                                    "error_message string, sync_type string")
    with pytest.raises(extract.EmptyRefreshError):
        extract.run_full_refresh(pages, log, T0)


def test_full_refresh_adds_to_the_run_log(spark, sf_tiny, tmp_path):
    before = spark.read.parquet(f"{sf_tiny}/sync_runs.parquet")
    for runs in (1, 2):
        extract.full_refresh(spark, sf_tiny, state=str(tmp_path))
        log = spark.read.parquet(State(spark, str(tmp_path)).current("sync_runs"))
        assert log.count() == before.count() + runs and log.select("sync_id").distinct().count() == log.count()
        assert before.select(log.columns).exceptAll(log).count() == 0
    pages = spark.read.parquet(f"{sf_tiny}/api_pages.parquet")
    _, path = extract.run_full_refresh(pages, before, T0)
    assert spark.read.parquet(path).count() == before.count() + 1


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_quality_report_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(silver_quality_tests(spark, folder), duck(folder, SILVER_QUALITY_TESTS_SQL), ordered=True)


def test_quality_failures_agree_with_report(spark, odd_dir):
    report = {r.check_name: r.failures for r in silver_quality_tests(spark, odd_dir).collect()}
    failures = quality_failures(spark, odd_dir).collect()
    for name, count in report.items():
        rows = [r for r in failures if r.check_name == name]
        if name.endswith("not_null") or name == "nutriments_code_relationship":
            assert sum(r.n for r in rows) == count
        if name.endswith("_unique") or name.endswith("_accepted"):
            assert len(rows) == count


def test_generic_checks(spark):
    df = spark.createDataFrame([("a",), ("z",), (None,), ("z",)], "v string")
    assert quality.check_not_null(df, "v").count() == 1
    assert [(r.v, r.n) for r in quality.check_unique(df, "v").collect()] == [("z", 2)]
    assert [r.v for r in quality.check_accepted_values(df, "v", ["a", None]).collect()] == ["z"]
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.v for r in quality.check_relationships(df, "v", parent, "k").collect()] == ["z", "z"]
