import json

from pyspark.sql import functions as F

from larder.plans import extract, feed, layers, monitoring

JOBS = [feed.replay_daily_syncs, monitoring.feed_arrival_lag, layers.silver_products, feed.sync_counts,
        extract.extract_pages_to_bronze, feed.changed_since]


def _rows(df):
    cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c)
            for c, t in df.dtypes]
    return sorted(json.dumps(r.asDict(), sort_keys=True, default=str) for r in df.select(*cols).collect())


def test_results_do_not_depend_on_session_zone_or_ansi(spark, sf_tiny):
    baseline = {job.__name__: _rows(job(spark, sf_tiny)) for job in JOBS}
    zone = spark.conf.get("spark.sql.session.timeZone")
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        for job in JOBS:
            assert _rows(job(spark, sf_tiny)) == baseline[job.__name__], job.__name__
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
