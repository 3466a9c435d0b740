import hashlib
import math
import re
import tempfile
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from larder.plans import feed, search
from larder.sources.state import State
from tests.oracle import assert_same


def _vector(text):
    counts = [0] * 64
    for token in re.findall(r"[^\W_]+", (text or "").lower()):
        digest = hashlib.md5(token.encode()).hexdigest()
        counts[int(digest[:8], 16) % 64] += 1 if int(digest[8:10], 16) % 2 == 0 else -1
    norm = math.sqrt(sum(c * c for c in counts))
    return [c / norm if norm else 0.0 for c in counts]


def test_search_matches_brute_force(spark, sf_tiny):
    index = search.current_index(spark, sf_tiny).toPandas()
    vectors = [_vector(d) for d in index.document]
    requests = pq.read_table(f"{sf_tiny}/search_requests.parquet").to_pylist()
    want = []
    for r in requests:
        q = _vector(r["query_text"])
        scored = []
        for code, e in zip(index.code, vectors):
            d = 0.0
            for a, b in zip(q, e):
                d += (a - b) * (a - b)
            scored.append((d, code.encode(), code))
        scored.sort()
        want += [(r["request_id"], i + 1, c, d) for i, (d, _, c) in enumerate(scored[: r["n_results"]])]
    got = sorted((x.request_id, x.rank, x.code, x.distance)
                 for x in search.search_similar_products(spark, sf_tiny).collect())
    assert got == sorted(want)


def test_index_grows_and_a_rerun_adds_nothing(spark, sf_tiny):
    state = tempfile.mkdtemp(prefix="state-")
    before = search.search_similar_products(spark, sf_tiny).toPandas()
    added = search.index_new_products(spark, sf_tiny, state).count()
    assert added > 0
    assert search.index_new_products(spark, sf_tiny, state).count() == 0
    index = search.current_index(spark, sf_tiny, state)
    assert "counts" in index.columns
    assert index.count() == added + pq.read_table(f"{sf_tiny}/indexed_products.parquet").num_rows
    assert_same(search.search_similar_products(spark, sf_tiny, state), before)


def test_next_sync_goes_on_from_the_last(spark, sf_tiny):
    state = tempfile.mkdtemp(prefix="state-")
    first = feed.incremental_sync(spark, sf_tiny, state)
    assert_same(first, feed.incremental_sync(spark, sf_tiny).toPandas())
    feed.incremental_sync(spark, sf_tiny, state)
    runs = State(spark, state).table("sync_runs", None).orderBy(F.desc("sync_id")).limit(2).collect()
    assert runs[0].sync_id == runs[1].sync_id + 1
    assert runs[0].records_processed < runs[1].records_processed
    assert first.count() > 0  # the first run's version stays readable


def test_daily_replay_matches_sequential_syncs(spark, sf_small):
    changes = sorted(pq.read_table(f"{sf_small}/product_changes.parquet").to_pylist(),
                     key=lambda r: (r["landed_at"], r["change_id"]))
    known = {r["code"] for r in pq.read_table(f"{sf_small}/catalog_products.parquet", columns=["code"]).to_pylist()}
    import json
    import datetime as dt
    per_day = defaultdict(lambda: [0, 0, 0])
    start = dt.date(2026, 1, 1)
    for r in changes:
        try:
            doc = json.loads(r["line"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        day = max(r["landed_at"].astimezone(dt.timezone.utc).date(), start)
        if day > dt.date(2026, 6, 30):
            continue
        stats = per_day[day.isoformat()]
        stats[0] += 1
        code = doc.get("code")
        if code is None or code == "":
            continue
        if code not in known:
            known.add(code)
            stats[1] += 1
        else:
            stats[2] += 1
    got = {r.sync_day: [r.records_processed, r.records_inserted, r.records_updated]
           for r in feed.replay_daily_syncs(spark, sf_small).collect()}
    assert len(got) == 181
    for day, stats in got.items():
        assert stats == per_day.get(day, [0, 0, 0]), day


def test_daily_replay_keeps_no_feed_lines_in_memory(spark, tmp_path, sf_tiny, monkeypatch):
    """A kept partition is read whole by one task, so only one row for each product may be kept."""
    for table in ("catalog_products", "sync_runs"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf_tiny}/{table}.parquet")
    lines = [(i, "f", i, f'{{"code": "{i % 3}", "product_name": "n{i}"}}') for i in range(60)]
    changes = spark.createDataFrame(lines, "change_id bigint, file_name string, line_no bigint, line string")
    changes.selectExpr("*", "timestamp'2026-02-01 10:00:00' AS landed_at").write.parquet(str(tmp_path / "product_changes.parquet"))
    kept, persist = [], type(changes).persist
    monkeypatch.setattr(type(changes), "persist", lambda df, *level: kept.append(df.count()) or persist(df, *level))
    rows = {r.sync_day: r for r in feed.replay_daily_syncs(spark, str(tmp_path)).collect()}
    assert rows["2026-02-01"].records_processed == 60
    assert all(n <= 3 for n in kept)


def test_approximate_search_recall_and_distances(spark, sf_small):
    requests = {r.request_id: r.query_text for r in spark.read.parquet(f"{sf_small}/search_requests.parquet").collect()}
    exact = {(r.request_id, r.code): r.distance for r in search.search_similar_products(spark, sf_small).collect()
             if any(ch.isalnum() for ch in requests[r.request_id])}
    approx = search.approx_search_similar(spark, sf_small).collect()
    seen = set()
    for r in approx:
        assert (r.request_id, r.code) not in seen
        seen.add((r.request_id, r.code))
        d = _vector(requests[r.request_id])
        e = _vector(r.document)
        want = sum((a - b) * (a - b) for a, b in zip(d, e))
        assert abs(r.distance - want) <= 1e-6 * want
    found = sum(1 for key in exact if key in seen)
    assert found >= 0.9 * len(exact)


def test_index_update_matches_reference_sql(spark, sf_small):
    from tests.oracle import assert_same, duck

    assert_same(search.index_new_products(spark, sf_small), duck(sf_small, search.INDEX_NEW_PRODUCTS_SQL), rel=1e-6)


def test_search_matches_reference_sql(spark, sf_small):
    from tests.oracle import assert_same, duck

    assert_same(search.search_similar_products(spark, sf_small), duck(sf_small, search.SEARCH_SIMILAR_PRODUCTS_SQL))
