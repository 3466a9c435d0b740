import gzip
import json
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from larder.operators.search import embed_with
from larder.sources.documents import scan_change_files, source_select, to_bronze


def test_to_bronze_types_documents(spark):
    # Made-up product documents: full, sparse, quoted counter, explicit null tags, not an object.
    docs = [
        json.dumps({"code": "0042", "product_name": "Oat bar", "countries_tags": ["en:canada"], "nova_group": 4,
                    "created_t": 1700000000}),
        json.dumps({"code": "7", "nova_group": "3", "stores_tags": None}),
        "[1, 2]",
    ]
    df = spark.createDataFrame([(d,) for d in docs], "document string")
    rows = {r.code: r for r in to_bronze(df, imported_at=F.lit("2026-01-01 00:00:00")).collect()}
    assert set(rows) == {"0042", "7"}
    assert rows["0042"].countries_tags == ["en:canada"] and rows["0042"].stores_tags == []
    assert rows["0042"].nova_group == 4 and rows["0042"].created_t == 1700000000
    assert rows["7"].nova_group == 3 and rows["7"].stores_tags is None and rows["7"].countries_tags == []
    assert rows["7"].data == docs[1]


def test_source_select(spark):
    df = spark.createDataFrame([("1", ["en:canada"]), ("2", ["fr:canada"]), ("3", None)],
                               "code string, countries_tags array<string>")
    assert [r.code for r in source_select(df, ["code"]).collect()] == ["1"]


def test_scan_change_files_numbers_lines(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    for name, lines in (("a.json.gz", ['{"code":"1"}', '{"code":"2"}', "{bad"]), ("b.json.gz", ['{"code":"3"}'])):
        with gzip.open(os.path.join(folder, name), "wt") as handle:
            handle.write("\n".join(lines) + "\n")
    rows = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in scan_change_files(spark, folder).collect())
    assert rows == [("a.json.gz", 1, '{"code":"1"}'), ("a.json.gz", 2, '{"code":"2"}'), ("a.json.gz", 3, "{bad"),
                    ("b.json.gz", 1, '{"code":"3"}')]


def test_large_plain_files_are_numbered_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    for k, name in enumerate(("z.json", "a.json")):
        path = os.path.join(folder, name)
        with open(path, "w") as handle:
            handle.writelines(f'{{"code":"{name}-{i}"}}\n' for i in range(1, 3001))
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = scan_change_files(spark, folder).orderBy("change_id").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.change_id for r in rows] == list(range(1, 6001))
    assert [r.line for r in rows] == [f'{{"code":"{name}-{i}"}}' for name in ("z.json", "a.json") for i in range(1, 3001)]
    assert [r.line_no for r in rows] == 2 * list(range(1, 3001))


def test_user_encoder_runs_in_batches(spark):
    df = spark.createDataFrame([("1", "apple pie"), ("2", ""), ("3", None)], "code string, document string")

    def encoder(texts):
        return np.array([[len(t), 1.0 if t else 0.0] for t in texts])

    rows = {r.code: r.vector for r in embed_with(df, encoder).collect()}
    assert rows["1"] == [9 / (82 ** 0.5), 1 / (82 ** 0.5)]
    assert rows["2"] == [0.0, 0.0] and rows["3"] == [0.0, 0.0]


def test_search_with_user_encoder(spark):
    from larder.operators.search import search_similar

    index = spark.createDataFrame([("a", "red apple", "X", True), ("b", "green pear", "Y", True),
                                   ("c", "red cherry", "Z", False)],
                                  "code string, document string, brand string, has_ingredients boolean")
    requests = spark.createDataFrame([(1, "red", 2)], "request_id long, query_text string, n_results int")

    def encoder(texts):
        # A made-up two-word vocabulary encoder for the test.
        return np.array([[t.count("red"), t.count("green")] for t in texts], dtype=float)

    got = [(r.rank, r.code) for r in search_similar(index, requests, encoder).orderBy("rank").collect()]
    assert got == [(1, "a"), (2, "c")]


def test_flatten_struct_names_and_collisions(spark):
    import pytest

    from larder.operators.nested import flatten_json_numbers, flatten_struct

    df = spark.createDataFrame([("1", (1.5, ("x",)))], "code string, nutriments struct<`energy-kcal`: double, "
                                                       "inner: struct<unit: string>>")
    flat = flatten_struct(df)
    assert flat.columns == ["code", "nutriments__energy_kcal", "nutriments__inner__unit"]
    assert tuple(flat.first()) == ("1", 1.5, "x")
    clash = spark.createDataFrame([((1.0, 2.0),)], "n struct<`energy-kcal`: double, energy_kcal: double>")
    with pytest.raises(ValueError):
        flatten_struct(clash)
    with pytest.raises(ValueError):
        flatten_json_numbers(F.lit("{}"), "n", ["energy-kcal", "energy_kcal"])


def test_strict_read_fails_on_a_malformed_line(spark):
    import pytest

    from larder.sources.documents import read_change_files_strict

    folder = tempfile.mkdtemp(prefix="strict-")
    # Made-up landed file whose second line is cut short on purpose.
    with open(os.path.join(folder, "a.json"), "w") as handle:
        handle.write('{"code":"1"}\n{"code":\n')
    with pytest.raises(Exception):
        read_change_files_strict(spark, folder, "code string").collect()
    with open(os.path.join(tempfile.mkdtemp(prefix="strict-"), "b.json"), "w") as handle:
        handle.write('{"code":"1"}\n')
        good = handle.name
    assert [r.code for r in read_change_files_strict(spark, good, "code string").collect()] == ["1"]
