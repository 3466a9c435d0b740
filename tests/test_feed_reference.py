import pytest

from larder.plans import feed
from tests.oracle import assert_same, duck

CASES = [
    ("validate_change_lines", feed.validate_change_lines, feed.VALIDATE_CHANGE_LINES_SQL, False),
    ("select_canadian_feed", feed.select_canadian_feed, feed.SELECT_CANADIAN_FEED_SQL, False),
    ("changed_since", feed.changed_since, feed.CHANGED_SINCE_SQL, False),
    ("last_success_time", feed.last_success_time, feed.LAST_SUCCESS_TIME_SQL, False),
    ("sync_history", feed.sync_history, feed.SYNC_HISTORY_SQL, True),
    ("sync_counts", feed.sync_counts, feed.SYNC_COUNTS_SQL, False),
    ("incremental_sync", feed.incremental_sync, feed.INCREMENTAL_SYNC_SQL, False),
    ("load_delta_products", feed.load_delta_products, feed.LOAD_DELTA_PRODUCTS_SQL, False),
    ("load_delta_packagings", feed.load_delta_packagings, feed.LOAD_DELTA_PACKAGINGS_SQL, False),
    ("infer_feed_schema", feed.infer_feed_schema, feed.INFER_FEED_SCHEMA_SQL, False),
    ("replay_daily_syncs", feed.replay_daily_syncs, feed.REPLAY_DAILY_SYNCS_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_feed_job_matches_reference_sql(spark, request, which, name, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), ordered=ordered)
