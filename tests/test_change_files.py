import gzip
import os

import pytest

from larder.plans import change_files, feed
from larder.sources.state import State
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_ledger_matches_reference_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(change_files.load_change_files(spark, folder), duck(folder, change_files.LOAD_CHANGE_FILES_SQL))


def test_loads_in_any_order_and_with_a_stop_equal_one_load(spark, sf_tiny, tmp_path, monkeypatch):
    changes = spark.read.parquet(f"{sf_tiny}/product_changes.parquet")
    bronze = spark.read.parquet(f"{sf_tiny}/catalog_products.parquet")
    state = State(spark, str(tmp_path))
    half = changes.where("crc32(cast(file_name as binary)) % 2 = 0")
    first = change_files.load_files(state, bronze, half)

    def stop(self, name, path):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(State, "switch", stop)
        with pytest.raises(KeyboardInterrupt):
            change_files.load_files(state, bronze, changes)
    assert state.current(change_files.TABLE) == first
    path = change_files.load_files(state, bronze, changes)
    assert change_files.load_files(state, bronze, changes) == path  # nothing is new
    assert_same(spark.read.parquet(f"{path}/products").select(*feed.DELTA_COLUMNS), duck(sf_tiny, feed.LOAD_DELTA_PRODUCTS_SQL))
    assert_same(spark.read.parquet(f"{path}/packagings").select(*feed.PACKAGING_COLUMNS), duck(sf_tiny, feed.LOAD_DELTA_PACKAGINGS_SQL))
    assert_same(change_files.load_change_files(spark, sf_tiny, state=str(tmp_path)), duck(sf_tiny, change_files.LOAD_CHANGE_FILES_SQL))


def test_landed_gzip_files_load_once(spark, sf_tiny, tmp_path):
    landing, state = tmp_path / "landing zone", str(tmp_path / "state")
    landing.mkdir()

    def land(name, time, *lines):
        with gzip.open(landing / name, "wt") as file:
            file.write("\n".join(lines))
        os.utime(landing / name, (time, time))

    def load():
        rows = change_files.load_change_files(spark, sf_tiny, landed=str(landing), state=state).collect()
        return {os.path.basename(r.file_name): (r.line_count, r.rejected_lines, r.current_products) for r in rows}

    # Made-up files: a truncated line, and a file that lands late with older lines.
    land("b.json.gz", 2_000, '{"code":"1","product_name":"new"}', '{"code":"2"', '{"code":""}')
    assert load() == {"b.json.gz": (3, 1, 2)}
    land("a.json.gz", 1_000, '{"code":"1","product_name":"old"}', '{"code":"3"}', '{"brands":"x"}')
    land("c.json.gz", 2_000, '{"code":""}')
    for _ in range(2):
        assert load() == {"b.json.gz": (3, 1, 1), "a.json.gz": (3, 1, 1), "c.json.gz": (1, 0, 1)}
    path = State(spark, state).current(change_files.TABLE)
    assert spark.read.parquet(f"{path}/products").where("code = '1'").first().product_name == "new"
    assert sorted(r.line for r in spark.read.parquet(f"{path}/rejected").collect()) == ['{"brands":"x"}', '{"code":"2"']
