"""Checks on physical plans: the shapes the jobs rely on to scale."""

import pytest

from larder.operators import merge
from larder.plans import feed
from larder.sources import change_feed
from larder.sources.files import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bounded_merge_does_not_shuffle_the_target(spark, sf_tiny):
    bronze = read_table(spark, sf_tiny, "catalog_products")
    docs = change_feed.feed_documents(read_table(spark, sf_tiny, "product_changes"))
    winners = merge.latest_per_key(docs.where(docs.code.isNotNull()), "code", change_feed.ARRIVAL_ORDER,
                                   keep=["landed_at", "change_id", "product_name"])
    merged = merge.upsert_update(bronze, winners.select("code", "product_name"), "code", ["product_name"])
    merged.write.format("noop").mode("overwrite").save()
    merged.collect()
    plan = plan_of(merged).split("Initial Plan")[0]
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_dense_keys_use_no_single_partition_row_window(spark, sf_tiny):
    from larder.operators import gold, silver

    facts = gold.fact_products(silver.silver_products(read_table(spark, sf_tiny, "catalog_products")))
    plan = plan_of(facts)
    assert "row_number()" not in plan
    assert "BroadcastHashJoin" in plan
