from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from larder.operators import merge
from larder.plans.feed import delta_target, delta_winners, empty_packagings, merge_delta
from larder.sources import change_feed

CHANGE_SCHEMA = "change_id bigint, file_name string, line_no bigint, landed_at timestamp, code string, line string"


def _changes(spark, lines):
    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = [(i, "f", i + 1, t0.replace(minute=i), None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, CHANGE_SCHEMA)


def test_quarantine_reasons(spark):
    # Made-up feed lines: truncated, array, no code, null code, empty code, padded code.
    lines = ['{"code":"1"', "[1]", '{"product_name":"x"}', '{"code":null}', '{"code":""}', '{"code":" 7 "}']
    got = [r.reason for r in change_feed.validate_change_lines(_changes(spark, lines)).orderBy("change_id").collect()]
    assert got == ["invalid_json", "invalid_json", "missing_code", "missing_code", "empty_code"]


def test_sync_counts_law(spark):
    target = spark.createDataFrame([("A",)], "code string")
    lines = [("A", 1), ("B", 2), ("B", 3), (None, 4), ("", 5)]
    batch = spark.createDataFrame(lines, "code string, seq int")
    per_key = merge.latest_per_key(batch, "code", ["seq"], count_lines=True)
    row = merge.sync_counts(per_key, target, "code", skip_empty=True).first()
    assert (row.records_processed, row.records_inserted, row.records_updated) == (5, 1, 2)


def test_last_row_wins_with_hot_key(spark):
    rows = [("hot", i, f"v{i}") for i in range(2000)] + [("cold", 5, "c")]
    batch = spark.createDataFrame(rows, "code string, seq int, v string").repartition(8)
    got = {r.code: r.v for r in merge.latest_per_key(batch, "code", ["seq"]).collect()}
    assert got == {"hot": "v1999", "cold": "c"}


def test_upserts(spark):
    target = spark.createDataFrame([("A", "old", "keep"), ("B", "b", "b2")], "code string, name string, other string")
    winners = spark.createDataFrame([("A", "new"), ("", "empty")], "code string, name string")
    replaced = {r.code: (r.name, r.other) for r in merge.upsert_replace(target, winners, "code").collect()}
    assert replaced == {"A": ("new", None), "B": ("b", "b2"), "": ("empty", None)}
    updated = {r.code: (r.name, r.other) for r in merge.upsert_update(target, winners, "code", ["name"]).collect()}
    assert updated == {"A": ("new", "keep"), "B": ("b", "b2"), "": ("empty", None)}


def test_shrinking_packaging_list_leaves_no_rows(spark):
    # Made-up product with three packaging components, then a later line without any.
    first = '{"code":"P","packagings":[{"material":"a"},{"material":"b"},null,{"material":"c"}]}'
    later = '{"code":"P","packagings":[]}'
    bronze = spark.createDataFrame([], "code string, product_name string, brands string, categories string, "
                                       "ingredients_text string, nutriscore_grade string, countries_tags array<string>, "
                                       "stores_tags array<string>, nova_group bigint, last_modified_t bigint, "
                                       "row_id string")
    docs = change_feed.feed_documents(_changes(spark, [first]))
    products, children = merge_delta(delta_target(bronze), empty_packagings(spark), delta_winners(docs), "l1")
    assert sorted(r.material for r in children.collect()) == ["a", "b", "c"]
    docs2 = change_feed.feed_documents(_changes(spark, [later]))
    products2, children2 = merge_delta(products, children, delta_winners(docs2), "l2")
    assert children2.count() == 0
    assert products2.count() == 1


def test_schema_evolution_widens_to_string(spark):
    old = spark.createDataFrame([("A", 4)], "code string, nova_group bigint")
    new = spark.createDataFrame([("B", "4", "x")], "code string, nova_group string, extra string")
    a, b = merge.evolve_schema(old, new)
    rows = {r.code: (r.nova_group, r.extra) for r in a.unionByName(b).collect()}
    assert rows == {"A": ("4", None), "B": ("4", "x")}


def test_feed_schema_kinds(spark):
    # Made-up lines covering each JSON kind and a mixed field.
    lines = ['{"a":4,"b":"4","c":4.0,"d":null,"e":[1],"f":{"x":1},"g":true}', '{"a":5,"b":4,"c":1e3}', "bad"]
    got = {r.field: (r.json_type, r.present_lines, r.non_null_lines)
           for r in change_feed.infer_feed_schema(_changes(spark, lines)).collect()}
    assert got == {"a": ("bigint", 2, 2), "b": ("string", 2, 2), "c": ("double", 2, 2), "d": ("null", 1, 0),
                   "e": ("array", 1, 1), "f": ("object", 1, 1), "g": ("boolean", 1, 1)}


def test_changed_since_cursor(spark):
    lines = ['{"code":"1","last_modified_t":100}', '{"code":"2","last_modified_t":200}', '{"code":"3"}']
    docs = change_feed.feed_documents(_changes(spark, lines))
    cursor = F.lit(datetime(1970, 1, 1, 0, 2, 30, tzinfo=timezone.utc))
    assert [r.code for r in change_feed.changed_since(docs, cursor).collect()] == ["2"]
    assert change_feed.changed_since(docs, F.lit(None).cast("timestamp")).count() == 3
    newest = change_feed.changed_since(docs, None, batch_size=1).collect()
    assert [r.code for r in newest] == ["2"]


@pytest.mark.parametrize("limit", ["-1", "10m"])
def test_upserts_agree_with_and_without_broadcast(spark, limit):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    try:
        _check_upserts(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _check_upserts(spark):
    target = spark.createDataFrame([("A", "old", "keep"), ("B", "b", "b2"), (None, "n", "n2")],
                                   "code string, name string, other string")
    winners = spark.createDataFrame([("A", "new"), ("", "empty"), ("C", "c")], "code string, name string")
    rows = sorted(("~" if r.code is None else r.code, r.name, r.other) for r in
                  merge.upsert_update(target, winners, "code", ["name"]).collect())
    assert rows == [("", "empty", None), ("A", "new", "keep"), ("B", "b", "b2"), ("C", "c", None), ("~", "n", "n2")]
    replaced = sorted(("~" if r.code is None else r.code, r.name, r.other) for r in
                      merge.upsert_replace(target, winners, "code").collect())
    assert replaced == [("", "empty", None), ("A", "new", None), ("B", "b", "b2"), ("C", "c", None), ("~", "n", "n2")]
    batch = spark.createDataFrame([("A", 1), ("C", 2), ("C", 3), (None, 4), ("", 5)], "code string, seq int")
    per_key = merge.latest_per_key(batch, "code", ["seq"], count_lines=True)
    row = merge.sync_counts(per_key, target, "code").first()
    assert (row.records_processed, row.records_inserted, row.records_updated) == (5, 1, 2)
