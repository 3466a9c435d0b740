import math

import pytest
from pyspark.sql import functions as F

from larder.functions.cleaning import epoch_seconds, strip_tag_prefix
from larder.sources.change_feed import LINE_SCHEMA, changed_since
from larder.functions.json_values import decimal_or_null, parse_object, raw_struct, is_object
from larder.functions.tags import has_exact_tag, mentions_country
from larder.operators.gold import fact_products
from larder.operators.silver import main_category


def test_country_flag_cases(spark):
    rows = [(["en:canada"],), (["fr:Canada"],), (["en:france"],), ([],), (None,), ([None],), (["xx:Canada-east"],)]
    df = spark.createDataFrame(rows, "tags array<string>")
    got = [r[0] for r in df.select(mentions_country("tags")).collect()]
    assert got == [True, True, False, False, False, False, True]
    exact = [r[0] for r in df.select(has_exact_tag("tags", "en:canada")).collect()]
    assert exact == [True, False, False, False, False, False, False]


def test_json_numbers(spark):
    # Made-up nutrient documents with the kinds of dirt the feed carries.
    docs = ['{"n":{"v":7.5}}', '{"n":{"v":"7.5"}}', '{"n":{"v":"n/a"}}', '{"n":{}}', '{"n":{"v":" -3 "}}',
            '{"n":{"v":"<0.5"}}', '{"n":{"v":""}}', '{"n":{"v":1e400}}', '{"n":{"v":"1e3"}}', '{"n":"x"}',
            '{"n":{"v":"NaN"}}', '{"n":{"v":true}}']
    df = spark.createDataFrame([(d,) for d in docs], "d string")
    schema = "struct<n: struct<v: string>>"
    got = [r[0] for r in df.select(decimal_or_null(F.from_json("d", schema)["n"]["v"])).collect()]
    assert got == [7.5, 7.5, None, None, -3.0, None, None, None, 1000.0, None, None, None]


def test_invalid_lines_are_marked(spark):
    lines = ['{"code":"1"}', '{"code":"1"', "[1]", '"s"', "{}"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = parse_object(F.col("line"), raw_struct(["code"]))
    assert [r[0] for r in df.select(is_object(parsed)).collect()] == [True, False, False, False, True]


def test_only_plain_single_objects_are_accepted(spark):
    # Made-up lines, each broken in its own way but the last three.
    lines = ['{"code":"1"}],[{"a":1}', '{"code":"1"} ] x}', "{'code':'1'}", '{"code":NaN}', '{"code":"1"} x', '{"code":"1"}{"code":"2"}', '{"code":"1"},{"code":"2"}',
             '{"code":"1"}]', "null", "", None, '{"code":"1"} ', '{"code":"1","countries_tags":"en:canada"}',
             '{"code":"1","packagings":["box"]}']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    parsed = parse_object(F.col("line"), LINE_SCHEMA)
    got = df.select(is_object(parsed), parsed["code"], parsed["countries_tags"]).collect()
    assert [r[0] for r in got] == [False] * 11 + [True] * 3
    assert [tuple(r)[1:] for r in got[-3:]] == [("1", None)] * 3


def test_a_huge_epoch_spoils_only_its_own_line(spark):
    rows = [(1, 9223372036854775807), (2, 0), (3, 1_767_225_600), (4, None)]
    df = spark.createDataFrame(rows, "change_id bigint, last_modified_t bigint")
    cursor = F.lit("2026-01-01 00:00:00").cast("timestamp")
    assert sorted(r.change_id for r in changed_since(df, cursor).collect()) == [1, 3]
    assert [r[0] is None for r in df.select(epoch_seconds("last_modified_t")).orderBy("change_id").collect()] == [
        True, False, False, True]


def test_main_category_and_prefix(spark):
    df = spark.createDataFrame([(" Snacks, Bars",), ("Drinks",), ("",), (None,), (" , x",)], "c string")
    assert [r[0] for r in df.select(main_category(F.col("c"))).collect()] == ["Snacks", "Drinks", None, None, None]
    tags = spark.createDataFrame([("en:null",), ("en:colas",), ("fr:en:x",), (None,), ("en:en:x",)], "c string")
    assert [r[0] for r in tags.select(strip_tag_prefix("c")).collect()] == [None, "colas", "fr:en:x", None, "en:x"]


def test_dense_keys_in_binary_order(spark):
    df = spark.createDataFrame([(c,) for c in ["10", "9", "010"]], "code string")
    for col in ["product_name", "brands", "quantity", "categories", "nutriscore_grade"]:
        df = df.withColumn(col, F.lit(None).cast("string"))
    for col in ["nova_group", "additives_n", "ingredients_n", "scans_n", "unique_scans_n"]:
        df = df.withColumn(col, F.lit(None).cast("bigint"))
    for col in ["created_at", "last_modified_at"]:
        df = df.withColumn(col, F.lit(None).cast("timestamp"))
    got = {r.code: r.product_sk for r in fact_products(df.repartition(3)).collect()}
    assert got == {"010": 1, "10": 2, "9": 3}


def test_dense_keys_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select(F.format_string("%07d", (F.col("id") * 7919) % 100003).alias("code"))
    for col in ["product_name", "brands", "quantity", "categories", "nutriscore_grade"]:
        base = base.withColumn(col, F.lit(None).cast("string"))
    for col in ["nova_group", "additives_n", "ingredients_n", "scans_n", "unique_scans_n"]:
        base = base.withColumn(col, F.lit(None).cast("bigint"))
    for col in ["created_at", "last_modified_at"]:
        base = base.withColumn(col, F.lit(None).cast("timestamp"))
    a = sorted((r.code, r.product_sk) for r in fact_products(base.repartition(7), partitions=5).collect())
    b = sorted((r.code, r.product_sk) for r in fact_products(base.repartition(2), partitions=11).collect())
    assert a == b
    assert [k for _, k in a] == list(range(1, 5001))
