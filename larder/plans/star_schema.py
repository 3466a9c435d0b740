"""The job that builds the export's star schema as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import star_schema as star
from larder.session import new_location
from larder.sources.files import read_table

_LISTS_SQL = " UNION ALL ".join(
    f"SELECT '{column.removesuffix('_tags')}' AS dimension, code, unnest({column}) AS tag FROM product_dump" for column in star.STAR_LISTS)

BUILD_STAR_SCHEMA_SQL = f"""
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY tag) AS member_key, tag, count(DISTINCT code) AS product_count
FROM ({_LISTS_SQL}) WHERE code IS NOT NULL AND tag IS NOT NULL GROUP BY dimension, tag
"""


class OpenLinkError(RuntimeError):
    """A link of the star schema has no product or no member."""


def write_star_schema(dump: DataFrame, path: str) -> None:
    """Write the tables ``facts``, ``members``, ``links`` and ``packaging_components`` below ``path``.

    ``members`` and ``links`` have one folder per dimension, each readable as a table of its own. Fails if any link's
    product or member is missing.
    """
    spark = dump.sparkSession

    def written(df: DataFrame, name: str, *folders: str) -> DataFrame:
        df.write.partitionBy(*folders).parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    tags = written(star.product_tags(dump), "tags")
    facts = written(star.product_facts(dump), "facts")
    members = written(star.dimension_members(tags), "members", "dimension")
    links = written(star.product_links(tags, facts, members), "links", "dimension")
    components = members.where(F.col("dimension") == star.COMPONENTS)
    written(components.select("member_key", F.from_json("tag", star.COMPONENT).alias("component"), "product_count")
            .select("member_key", "component.*", "product_count"), star.COMPONENTS)
    missing = star.open_links(links, facts, members).count()
    if missing:
        raise OpenLinkError(f"{missing} links have no product or no member")


def build_star_schema(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the star schema of the nested export and return the members of all tag dimensions.

    The tables go to the new folder ``output``, or to a fresh one below the session's shared folder.
    """
    path = output or new_location(spark, "star_schema")
    write_star_schema(read_table(spark, folder, "product_dump"), path)
    return spark.read.parquet(f"{path}/members").where(F.col("dimension") != star.COMPONENTS).select(
        "dimension", "member_key", "tag", "product_count")
