import pytest

from larder.plans import silver_changes
from larder.sources.keyed_table import KeyedTable
from larder.sources.state import State
from tests.oracle import assert_same, duck

NEW_TABLE = silver_changes._SILVER_SQL.format(products=f"({silver_changes.LOAD_DELTA_PRODUCTS_SQL})")


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_changes_match_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(silver_changes.sync_silver_changes(spark, folder), duck(folder, silver_changes.SYNC_SILVER_CHANGES_SQL))


def test_table_follows_and_untouched_files_stay(spark, sf_tiny, tmp_path):
    state = State(spark, str(tmp_path))
    bronze, changes = (spark.read.parquet(f"{sf_tiny}/{name}.parquet") for name in ("catalog_products", "product_changes"))
    table = lambda path: KeyedTable(spark, path, "code", silver_changes.COLUMNS)
    first = silver_changes.sync_table(state, bronze, changes, 16)
    assert_same(table(first).rows(), duck(sf_tiny, NEW_TABLE))

    again = silver_changes.sync_table(state, bronze, changes, 16)
    assert spark.read.parquet(f"{again}/changes").isEmpty()
    assert table(again).parts == table(first).parts

    # A made-up edit that takes the name of one product.
    code = table(first).rows().first().code
    edit = spark.createDataFrame([(1, "f", 1, f'{{"code":"{code}"}}')], "change_id long, file_name string, line_no long, line string")
    last = silver_changes.sync_table(state, bronze, edit.selectExpr("*", "timestamp'2030-01-01' AS landed_at"), 16)
    assert [(r.code, r.change, r.changed_fields) for r in spark.read.parquet(f"{last}/changes").collect()] == [(code, "removed", None)]
    before, after = table(first), table(last)
    assert len([part for part in before.parts if before.parts[part] != after.parts[part]]) == 1
    assert after.rows().count() == before.rows().count() - 1 and after.rows().where(f"code = '{code}'").isEmpty()


def test_a_table_can_lose_all_rows_and_grow_again(spark, tmp_path):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "code string, n int")
    table = KeyedTable.create(rows, f"{tmp_path}/1", "code", "code string, n int", 3)
    table = table.replace(rows, rows.limit(0), f"{tmp_path}/2")
    assert table.rows().isEmpty() and set(table.parts) == {0, 1, 2}
    table = table.replace(rows, rows, f"{tmp_path}/3")
    assert sorted(map(tuple, table.rows().collect())) == [("a", 1), ("b", 2)]
