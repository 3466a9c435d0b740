import random

import pytest

from larder.operators.history import brand_shares, version_history
from larder.plans import history as jobs
from tests.oracle import assert_same, duck

CASES = [
    ("product_history", jobs.product_history, jobs.PRODUCT_HISTORY_SQL),
    ("brand_share_trend", jobs.brand_share_trend, jobs.BRAND_SHARE_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_job_matches_reference_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql))


def replay(edits):
    """Versions from applying each product's edits one by one."""
    seconds = {}
    for code, at, seq, name in sorted(edits, key=lambda e: e[2]):
        if code and at is not None and 0 <= at <= 253402300799:
            seconds[code, at] = name
    versions = []
    for (code, at), name in sorted(seconds.items()):
        last = versions[-1] if versions and versions[-1][0] == code else None
        if last and last[4] == name:
            last[5] += 1
        else:
            if last:
                last[3] = at
            versions.append([code, last[1] + 1 if last else 1, at, None, name, 1])
    return versions


def test_versions_equal_a_replay_with_one_hot_product(spark):
    rng = random.Random(5)
    codes, names = ["hot"] * 30 + ["a", "b", "c", "", None], ["x", "y", None, ""]
    edits = [(rng.choice(codes), rng.choice([rng.randint(0, 2_000), rng.randint(0, 10**6), 86_399, 86_400]), seq, rng.choice(names))
             for seq in range(4_000)]
    edits += [("a", None, 5_000, "x"), ("a", -1, 5_001, "x"), ("a", 253402300800, 5_002, "x"), ("z", 0, 5_003, None), ("z", 253402300799, 5_004, None)]
    df = spark.createDataFrame(edits, "code string, last_modified_t bigint, seq bigint, name string").repartition(5)
    got = version_history(df, ["seq"], ["name"]).selectExpr("code", "version", "unix_seconds(valid_from)", "unix_seconds(valid_to)", "name", "edit_count")
    assert sorted(map(list, got.collect()), key=lambda r: r[:2]) == replay(edits)


def test_shares_use_each_months_last_edit_and_total(spark):
    jan, feb = 1_767_225_600, 1_769_904_000
    tags = ["en:canada"]
    edits = [("1", jan, 1, "n", "A", tags), ("1", jan + 5, 2, "n", "B", tags), ("2", jan, 3, "n", "A", tags), ("3", jan, 4, "n", "C", tags),
             ("1", feb, 5, "n", "A", tags), ("4", feb, 6, None, "A", tags), ("5", feb, 7, "n", "A", None), ("6", feb, 8, "n", "", tags)]
    df = spark.createDataFrame(edits, "code string, last_modified_t bigint, seq bigint, product_name string, brands string, countries_tags array<string>")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in brand_shares(df, ["seq"], k=2).collect()}
    assert got == {("2026-01", "A"): (1, 33.33), ("2026-01", "B"): (1, 33.33), ("2026-02", "A"): (1, 100.0), ("2026-02", "B"): (0, 0.0)}
