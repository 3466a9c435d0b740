import collections
import datetime
import json

import pytest

from larder.operators.sync_log import LOG_SCHEMA
from larder.plans.feed import incremental_sync, replay_daily_syncs, written_winners
from larder.plans.index_growth import grow_search_index
from larder.sources.state import State
from tests.oracle import duck

DAY = datetime.timedelta(days=1)


def run_by_run(folder, first=datetime.date(2026, 1, 1), last=datetime.date(2026, 6, 30)):
    """The index after doing every sync and every index update in turn."""
    def document(row):
        name, _, ingredients = row
        return None if name is None else f"{name}. Ingredients: {ingredients or 'N/A'}"

    bronze = {r.code: (r.product_name, r.brands, r.ingredients_text) for r in
              duck(folder, "SELECT code, product_name, brands, ingredients_text FROM catalog_products").astype(object).where(lambda d: d.notna(), None).itertuples()}
    index = {r.code: (r.document, r.brand, r.has_ingredients, r.indexed_at) for r in duck(folder, "SELECT * FROM indexed_products").itertuples()}
    lines = duck(folder, "SELECT timezone('UTC', landed_at)::DATE AS day, line FROM product_changes ORDER BY landed_at, change_id")
    days = collections.defaultdict(list)
    for day, line in zip(lines.day, lines.line):
        days[max(day.date(), first)].append(line)
    day, runs = first, []
    while day <= last:
        for line in days[day]:
            try:
                doc = json.loads(line)
            except ValueError:
                continue
            if doc.get("code"):
                bronze[doc["code"]] = (doc.get("product_name"), doc.get("brands"), doc.get("ingredients_text"))
        new = {code: (document(row), row[1] or "Unknown", row[2] is not None, day + DAY) for code, row in bronze.items()
               if code not in index and row[0] is not None}
        runs.append((len(index), len(new), len(index) + len(new)))
        index |= new
        day += DAY
    stale = {code: None if document(bronze.get(code, (None,) * 3)) is None else document(bronze[code]) != entry[0] for code, entry in index.items()}
    return {code: (*entry[:3], entry[3] if type(entry[3]) is datetime.date else entry[3].date(), stale[code]) for code, entry in index.items()}, runs


def entries(df):
    return {r.code: (r.document, r.brand, r.has_ingredients, r.indexed_at.date(), r.is_stale) for r in df.collect()}


@pytest.mark.parametrize("which", ["sf_tiny", "odd_dir"])
def test_index_equals_run_by_run_updates(spark, request, tmp_path, which):
    folder = request.getfixturevalue(which)
    expected, runs = run_by_run(folder)
    assert entries(grow_search_index(spark, folder, state=f"{tmp_path}/s")) == expected
    kept = State(spark, f"{tmp_path}/s")
    got = spark.read.parquet(kept.current("index_runs")).orderBy("last_sync").select("existing", "added", "total")
    assert list(map(tuple, got.collect())) == runs


def test_later_runs_go_on_from_the_stored_state(spark, sf_tiny, tmp_path):
    state = str(tmp_path)
    grow_search_index(spark, sf_tiny, last_day="2026-02-10", state=state)
    assert entries(grow_search_index(spark, sf_tiny, first_day="2026-02-11", state=state)) == run_by_run(sf_tiny)[0]
    runs = spark.read.parquet(f"{sf_tiny}/sync_runs.parquet").count()
    assert spark.read.parquet(State(spark, state).current("sync_runs")).count() == runs + 181


def test_what_stays_in_memory_has_one_row_for_each_product(spark, sf_tiny, monkeypatch):
    """A kept partition is read whole by one task, so the feed's lines may not be kept."""
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append((df.count(), df.select("code").distinct().count())) or persist(df, *level))
    grow_search_index(spark, sf_tiny)
    assert all(rows == products for rows, products in kept)


@pytest.mark.parametrize("sync", [replay_daily_syncs, incremental_sync])
def test_syncs_keep_no_products_in_memory(spark, tmp_path, monkeypatch, sync):
    """The merge reads each product's last line several times; one task would read a kept partition whole each time."""
    # Made-up products and feed lines.
    landed = datetime.datetime(2026, 1, 5, tzinfo=datetime.timezone.utc)
    lines = [(i, "f", i, landed, code, json.dumps({"code": code, "product_name": name})) for i, (code, name) in enumerate([("1", "new"), ("2", "x"), ("2", "y")])]
    tables = {
        "product_changes": (lines, "change_id bigint, file_name string, line_no bigint, landed_at timestamp, code string, line string"),
        "catalog_products": ([("1", "old"), ("3", "z")], "code string, product_name string"),
        "sync_runs": ([], LOG_SCHEMA)}
    for name, (rows, schema) in tables.items():
        table = spark.createDataFrame(rows, schema)
        if name == "catalog_products":
            table = table.selectExpr("*", "'' AS brands", "array('') AS countries_tags", "array('') AS stores_tags", "'' AS ingredients_text",
                                     "'' AS categories", "'' AS nutriscore_grade", "'{}' AS data", "timestamp '2025-01-01' AS imported_at")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    frame, kept = type(spark.range(1)), []
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *level: kept.append(df.columns) or persist(df, *level))
    assert sync(spark, str(tmp_path)).count() == (181 if sync is replay_daily_syncs else 3)
    assert kept == []


def test_more_products_are_merged_by_more_tasks(spark):
    sizes = {"spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in sizes}
    # Made-up products whose lines hardly compress.
    products = lambda n: spark.range(n).selectExpr("cast(id as string) as code", "sha2(cast(id as string), 512) as line")
    try:
        for name, value in sizes.items():
            spark.conf.set(name, value)
        few, many = (written_winners(products(n)) for n in (100, 10000))
        assert few.rdd.getNumPartitions() == 8 and many.rdd.getNumPartitions() > 30
        assert many.count() == many.select("code").distinct().count() == 10000
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
