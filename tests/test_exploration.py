import hashlib
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from larder.plans import exploration


def _dump(folder):
    return pq.read_table(f"{folder}/product_dump.parquet").to_pylist()


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_describe_numeric_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = _dump(folder)
    got = {r.column_name: r for r in exploration.describe_numeric(spark, folder).collect()}
    for name, stats in got.items():
        values = sorted(float(r[name]) for r in rows if r[name] is not None)
        assert stats["count"] == len(values)
        assert stats["null_count"] == len(rows) - len(values)
        if not values:
            assert stats.q50 is None and stats.mean is None
            continue
        for p, q in ((0.25, stats.q25), (0.5, stats.q50), (0.75, stats.q75)):
            assert q == values[math.ceil(p * len(values)) - 1]
        assert stats["min"] == values[0] and stats["max"] == values[-1]
        assert stats.mean == pytest.approx(np.mean(values), rel=1e-9)
        if len(values) > 1:
            assert stats.std == pytest.approx(np.std(values, ddof=1), rel=1e-9)


def test_approx_quartiles_within_one_percent(spark, sf_small):
    rows = _dump(sf_small)
    for stats in exploration.approx_describe_numeric(spark, sf_small).collect():
        values = sorted(float(r[stats.column_name]) for r in rows if r[stats.column_name] is not None)
        for p, q in ((0.25, stats.q25), (0.5, stats.q50), (0.75, stats.q75)):
            target = math.ceil(p * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * len(values)


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_hash_sample_matches_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = _dump(folder)
    n = len(rows) // 3
    keyed = sorted((hashlib.md5(r["code"].encode()).hexdigest(), r["code"]) for r in rows if r["code"] is not None)
    got = sorted((r.code_hash, r.code) for r in exploration.hash_sample(spark, folder, n=n).collect())
    assert got == sorted(keyed[:n])


def test_duplicate_rows_and_key(spark, odd_dir):
    rows = _dump(odd_dir)
    keys = [repr(sorted(r.items())) for r in rows]
    dupes = sum(keys.count(k) for k in set(keys) if keys.count(k) > 1)
    assert exploration.duplicate_row_count(spark, odd_dir).first().duplicate_rows == dupes
    pk = exploration.verify_primary_key(spark, odd_dir).first()
    codes = [r["code"] for r in rows]
    assert pk.distinct_codes == len(set(codes))
    assert pk.has_nulls == (None in codes)


def test_tag_dimension_matches_python(spark, odd_dir):
    rows = _dump(odd_dir)
    want = set()
    for r in rows:
        if r["code"] is None:
            continue
        for col in ("allergens_tags", "ingredients_tags", "countries_tags", "additives_tags", "traces_tags",
                    "food_groups_tags", "packaging_tags", "origins_tags"):
            for t in r[col] or []:
                if t is not None:
                    want.add((r["code"], col[: -len("_tags")], t))
    got = [(r.code, r.tag_type, r.tag) for r in exploration.tag_dimension(spark, odd_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_null_profile_and_threshold(spark, odd_dir):
    rows = _dump(odd_dir)
    got = {r.column_name: r for r in exploration.null_profile(spark, odd_dir).collect()}
    assert len(got) == len(rows[0])
    for name, r in got.items():
        assert r.null_count == sum(1 for x in rows if x[name] is None)
    high = [r.column_name for r in exploration.high_null_columns(spark, odd_dir).collect()]
    assert all(got[c].null_pct > 80 for c in high)
    assert all(c in high for c, r in got.items() if r.null_pct > 80)


def test_long_tables_keep_one_set_per_repeated_row(spark, odd_dir):
    rows = _dump(odd_dir)
    distinct = {repr(sorted(r.items())): r for r in rows if r["code"] is not None}.values()
    want = sum(1 for r in distinct for e in (r["nutriments"] or []) if e is not None and e["name"] is not None)
    assert exploration.nutriments_long(spark, odd_dir).count() == want
    want_pack = sum(1 for r in distinct for e in (r["packagings"] or []) if e is not None)
    assert exploration.packaging_dimension(spark, odd_dir).count() == want_pack


@pytest.mark.parametrize("n", [5, 50000])
def test_head_scan_returns_input_rows(spark, odd_dir, n):
    from collections import Counter

    rows = _dump(odd_dir)
    source = Counter((r["code"], r["brands"], r["nutriscore_grade"], r["created_t"]) for r in rows)
    got = Counter(tuple(r) for r in exploration.scan_parquet_head(spark, odd_dir, n=n).collect())
    assert sum(got.values()) == min(n, len(rows))
    assert all(source[key] >= count for key, count in got.items())
