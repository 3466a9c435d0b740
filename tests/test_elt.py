from larder.operators import quality
from larder.plans.extract import run_extract
from larder.sources.files import read_table


def test_checks_find_bad_rows_of_stored_tables(spark):
    # Made-up tables with one fault for each check.
    raw = spark.createDataFrame([("A",), ("A",), (None,), ("B",)], "code string")
    products = spark.createDataFrame(
        [("A", None, None, "z", 9), ("A", "a", False, "a", 1), (None, "n", True, None, None)],
        "code string, product_name string, is_canadian boolean, nutriscore_grade string, nova_group bigint")
    nutriments = spark.createDataFrame([("A",), (None,), ("B",)], "code string")
    rows = quality.stored_quality_report(raw, products, nutriments).collect()
    assert {r.check_name: (r.failures, r.status) for r in rows} == {name: (1, "fail") for name in quality.CHECKS}
