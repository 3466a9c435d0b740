"""Prepare documents as training data: filter, deduplicate, decontaminate, mask and mix.

``STAGES`` names each stage and its function of (spark, docs, folder of tables). A stage works on all that the one
before it kept. ``run`` writes every stage's result as Parquet below the session's shared folder and reads it again, so
a lost executor costs at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.decontamination import without_leaks
from larder.llm.mixing import mix_sources
from larder.llm.near_copies import group_near_copies
from larder.llm.personal_data import mask_personal_data
from larder.llm.toxicity import without_toxic
from larder.sources.files import read_table, write_version


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; the classifier learns from the labelled ones."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", "toxic")
    return without_toxic(docs, docs.select("doc_id", "text").join(labels, "doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: the one with the smallest doc_id. Of repeated rows, one stays."""
    copies = group_near_copies(docs, percent=80).filter("NOT kept")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_persons(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked."""
    return mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the mix of sources takes, with their words (``mix_size``) and the words taken, repeats counted.

    Different texts under one doc_id all get the larger figures of theirs.
    """
    taken = mix_sources(docs).groupBy(F.col("doc_id").alias("mix_id")).agg(
        F.max("size").alias("mix_size"), F.max("taken").alias("mix_taken")).filter("mix_taken > 0")
    return docs.join(taken, docs["doc_id"].eqNullSafe(taken["mix_id"])).select(
        *(docs[name] for name in docs.columns), taken["mix_size"], taken["mix_taken"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("decontamination", drop_leaks),
    ("personal data", mask_persons),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = write_version(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        docs = spark.read.parquet(path)
    return docs
