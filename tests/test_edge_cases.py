from datetime import datetime, timezone

from pyspark.sql import functions as F

from larder.operators import profiling, search, silver, sync_log

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)

BRONZE = ("code string, product_name string, brands string, quantity string, categories string, allergens string, "
          "traces string, ingredients_text string, countries_tags array<string>, stores_tags array<string>, "
          "nutriscore_grade string, nova_group bigint, additives_n bigint, ingredients_n bigint, scans_n bigint, "
          "unique_scans_n bigint, created_t bigint, last_modified_t bigint, row_id string, data string, "
          "imported_at timestamp")


def _bronze(spark, rows):
    full = [(code, name, None, None, None, None, None, None, tags, None, grade, None, None, None, None, None,
             1700000000, None, "r", "{}", T0) for code, name, tags, grade in rows]
    return spark.createDataFrame(full, BRONZE)


def test_silver_names_grades_and_epochs(spark):
    bronze = _bronze(spark, [("1", None, ["en:canada"], "a"), ("2", "", ["en:canada"], "unknown"),
                             ("3", "x", ["en:canada"], "A"), (None, "y", ["en:canada"], "b"),
                             ("4", "z", ["en:france"], "c")])
    rows = {r.code: r for r in silver.silver_products(bronze).collect()}
    assert set(rows) == {"2", "3"}
    assert rows["2"].nutriscore_grade is None and rows["3"].nutriscore_grade == "A"
    epochs = silver.silver_products(bronze).select(F.date_format(F.to_utc_timestamp("created_at", "UTC"),
                                                                 "yyyy-MM-dd HH:mm:ss").alias("t"),
                                                   F.unix_seconds("created_at").alias("s")).collect()
    assert {(r.s, r.t) for r in epochs} == {(1700000000, "2023-11-14 22:13:20")}


def test_cursor_is_null_when_only_failed_runs(spark):
    log = spark.createDataFrame([(1, T0, 0, None, None, "failed", "boom", "incremental")], sync_log.LOG_SCHEMA)
    assert sync_log.last_success_time(log).first().last_success is None


def test_key_profile_duplicates_and_threshold(spark):
    keys = spark.createDataFrame([("A",), (None,)], "code string")
    pk = profiling.verify_primary_key(keys).first()
    assert (pk.row_count, pk.distinct_codes, pk.is_unique, pk.has_nulls) == (2, 2, True, True)
    rows = spark.createDataFrame([("x", 1), ("x", 1), ("y", 1)], "a string, b int")
    assert profiling.duplicate_row_count(rows).first().duplicate_rows == 2
    eighty = spark.createDataFrame([(None,), (None,), (None,), (None,), ("v",)], "c string")
    assert profiling.high_null_columns(eighty).count() == 0
    assert profiling.high_null_columns(eighty, threshold=79.9).count() == 1


def test_index_document_text(spark):
    bronze = spark.createDataFrame([("1", "Tea", "", ""), ("2", "Jam", None, None), ("3", None, "x", "B")],
                                   "code string, product_name string, ingredients_text string, brands string")
    rows = {r.code: r for r in search.search_documents(bronze).collect()}
    assert set(rows) == {"1", "2"}
    assert (rows["1"].document, rows["1"].brand, rows["1"].has_ingredients) == ("Tea. Ingredients: N/A", "Unknown", True)
    assert (rows["2"].document, rows["2"].has_ingredients) == ("Jam. Ingredients: N/A", False)


def test_indexed_entries_stay_untouched(spark):
    bronze = spark.createDataFrame([("1", "New name", "new text", "B")],
                                   "code string, product_name string, ingredients_text string, brands string")
    index = spark.createDataFrame([("1", "Old name. Ingredients: old", "B", True)],
                                  "code string, document string, brand string, has_ingredients boolean")
    assert search.unindexed_documents(search.search_documents(bronze), index).count() == 0
