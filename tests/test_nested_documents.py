import collections
import json

import pytest

from larder.plans import feed, nested_documents
from larder.sources.state import State
from tests.oracle import duck


def plain_columns(lines):
    """The same description from walking each document by itself."""
    kinds, filled, rows = collections.defaultdict(set), collections.Counter(), collections.Counter()

    def values(value, name, table):
        if isinstance(value, dict):
            return [cell for key, inner in value.items() for cell in values(inner, [*name, key.replace("-", "_")], table)]
        if isinstance(value, list):
            for item in value:
                if item is not None:
                    row(item, table + "__" + ("__".join(name) if name else "list"))
            return []
        return [] if value is None else [("__".join(name) if name else "value", type(value).__name__)]

    def row(value, table):
        rows[table] += 1
        cells = values(value, [], table)
        for name, kind in cells:
            kinds[table, name].add(kind)
        filled.update({(table, name) for name, _ in cells})

    for line in lines:
        row(json.loads(line), "products")
    one = {"int": "bigint", "float": "double", "str": "string", "bool": "boolean"}
    kind = lambda found: one[min(found)] if len(found) == 1 else "double" if found == {"int", "float"} else "string"
    return sorted((*key, kind(found), filled[key], rows[key[0]]) for key, found in kinds.items())


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_columns_equal_a_plain_walk(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = duck(folder, feed._DELTA_LATEST_SQL).line
    assert sorted(map(tuple, nested_documents.load_nested_documents(spark, folder, parts=4).collect())) == plain_columns(lines)


def test_later_loads_replace_products_and_add_columns(spark, tmp_path):
    state = State(spark, str(tmp_path))

    def load(second, *lines):
        rows = [(second * 10 + i, "f", i, line) for i, line in enumerate(lines)]
        changes = spark.createDataFrame(rows, "change_id long, file_name string, line_no long, line string")
        path = nested_documents.load_documents(state, changes.selectExpr("*", f"timestamp_seconds({second}) AS landed_at"), 3)
        read = lambda name: sorted((r.asDict() for r in spark.read.parquet(f"{path}/tables/{name}").collect()), key=str)
        return path, read

    # Made-up documents: deep, mixed and clashing fields, large integers, half a surrogate pair, and lines to set aside.
    deep = '{"x":' * 300 + "1" + "}" * 300
    path, read = load(
        2, '{"code":"1","n":{"a-b":1,"a_b":2.5},"l":[[1,null],{"code":true},"t",null,{}],"big":99999999999999999999}',
        '{"code":"2","N":{"a_b":"z"},"n":3,"t":"\\ud800"}', '{"code":"3","d":' + deep + "}", '{"n":1}', "[1]", '{"code":""}')
    assert spark.read.parquet(f"{path}/rejected").count() == 2
    products = {row["_code"]: row for row in read("products")}
    assert set(products) == {"1", "2", "3", ""}
    assert products["1"]["n__a_b_"] == 1.0 and products["1"]["big"] == "9" * 20 and products["2"]["n"] == 3
    assert products["2"]["t"] == "?" and products["2"]["N__a_b"] == "z"
    assert products["3"]["d" + "__x" * 300] == 1
    assert read("products__l") == [
        {"_code": "1", "_place": [0], "code": None, "value": None}, {"_code": "1", "_place": [1], "code": True, "value": None},
        {"_code": "1", "_place": [2], "code": None, "value": "t"}, {"_code": "1", "_place": [4], "code": None, "value": None}]
    assert read("products__l__list") == [{"_code": "1", "_place": [0, 0], "value": 1}]

    # An older line changes nothing; a later one replaces the product with all its child rows.
    load(1, '{"code":"2","t":"old"}')
    path, read = load(3, '{"code":"1","l":["u"],"new":{"field":false}}')
    products = {row["_code"]: row for row in read("products")}
    assert products["1"]["new__field"] is False and products["2"]["new__field"] is None and products["2"]["t"] == "?"
    assert read("products__l") == [{"_code": "1", "_place": [0], "value": "u"}]
