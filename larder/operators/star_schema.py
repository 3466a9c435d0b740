"""A star schema from the nested export: product facts, dimension members with integer keys, and links between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.dimensions import TAG_LISTS, tag_dimension
from larder.operators.ordering import with_positions
from larder.session import shuffle_partitions

STAR_LISTS = (*TAG_LISTS, "categories_tags")
#: The dimension of whole packaging components, beside that of packaging tags.
COMPONENTS = "packaging_components"
COMPONENT = "struct<material: string, shape: string, number_of_units: bigint, recycling: string>"

FACTS = ("brands", "lang", "quantity", "nutriscore_grade", "nutriscore_score", "ecoscore_grade", "nova_group", "additives_n",
         "ingredients_n", "created_t", "popularity_key", "scans_n", "unique_scans_n", "obsolete")


def product_facts(dump: DataFrame) -> DataFrame:
    """One row per non-NULL code with ``product_key``, 1 to n in binary order of the codes.

    A repeated code keeps the row modified last; of several such rows, the one with the greatest values in column order.
    """
    last = F.max(F.struct("last_modified_t", *FACTS)).alias("last")
    rows = dump.where(F.col("code").isNotNull()).groupBy("code").agg(last).select("code", "last.*")
    return with_positions(rows, [F.col("code")], "product_key", shuffle_partitions(dump.sparkSession)).select(
        "product_key", "code", "last_modified_t", *FACTS)


def product_tags(dump: DataFrame) -> DataFrame:
    """Distinct (code, dimension, tag) of all dimensions; a packaging component is a tag in JSON."""
    tags = tag_dimension(dump, STAR_LISTS).select("code", F.col("tag_type").alias("dimension"), "tag")
    component = F.to_json(F.col("component").cast(COMPONENT))
    components = dump.where(F.col("code").isNotNull()).select("code", F.explode("packagings").alias("component")).where(
        F.col("component").isNotNull()).select("code", F.lit(COMPONENTS).alias("dimension"), component.alias("tag")).distinct()
    return tags.unionByName(components)


def dimension_members(tags: DataFrame) -> DataFrame:
    """Each dimension's distinct tags with ``member_key``, 1 to n in binary order, and how many products have them.

    All dimensions are numbered in one global order; each then starts again from its own first position.
    """
    counts = tags.groupBy("dimension", "tag").agg(F.count(F.lit(1)).alias("product_count"))
    placed = with_positions(counts, [F.col("dimension"), F.col("tag")], "position", shuffle_partitions(tags.sparkSession))
    first = placed.groupBy("dimension").agg(F.min("position").alias("first"))
    return placed.join(first, "dimension").select(
        "dimension", (F.col("position") - F.col("first") + 1).alias("member_key"), "tag", "product_count")


def product_links(tags: DataFrame, facts: DataFrame, members: DataFrame) -> DataFrame:
    """(dimension, product_key, member_key) for every tag of every product; a key that is not found is NULL."""
    return tags.join(facts.select("code", "product_key"), "code", "left").join(
        members.select("dimension", "tag", "member_key"), ["dimension", "tag"], "left").select("dimension", "product_key", "member_key")


def open_links(links: DataFrame, facts: DataFrame, members: DataFrame) -> DataFrame:
    """Links whose product or member does not exist."""
    no_product = links.join(facts.select("product_key"), "product_key", "left_anti")
    no_member = links.join(members.select("dimension", "member_key"), ["dimension", "member_key"], "left_anti")
    return no_product.select(*links.columns).unionByName(no_member.select(*links.columns)).distinct()
