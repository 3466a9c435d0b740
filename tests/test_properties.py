from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from larder.operators import merge

KEYS = st.sampled_from(["A", "B", "C", "", None, " A"])
BATCH = st.lists(st.tuples(KEYS, st.integers(0, 3)), min_size=0, max_size=12)
TARGET = st.lists(st.sampled_from(["A", "B", "Z"]), unique=True, max_size=3)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, target_keys, batch):
    target = spark.createDataFrame([(k, "old", "keep") for k in target_keys], "code string, v string, other string")
    rows = [(k, f"v{i}-{x}", i) for i, (k, x) in enumerate(batch)]
    lines = spark.createDataFrame(rows, "code string, v string, seq int")
    return target, lines


def _table(df):
    return sorted(("~" if r.code is None else r.code, r.v, r.other) for r in df.collect())


@SETTINGS
@given(target_keys=TARGET, batch=BATCH)
def test_merging_twice_equals_merging_once(spark, target_keys, batch):
    target, lines = _frames(spark, target_keys, batch)
    per_key = merge.latest_per_key(lines, "code", ["seq"], count_lines=True)
    winners = per_key.where(merge.valid_key("code", True)).select("code", "v")
    once = merge.upsert_update(target, winners, "code", ["v"])
    twice = merge.upsert_update(once, winners, "code", ["v"])
    assert _table(once) == _table(twice)
    counts = merge.sync_counts(per_key, target, "code").first()
    skipped = sum(1 for k, _ in batch if k is None or k == "")
    assert counts.records_processed == len(batch)
    assert counts.records_processed == counts.records_inserted + counts.records_updated + skipped
    valid = {k for k, _ in batch if k}
    assert counts.records_inserted == len(valid - set(target_keys))
