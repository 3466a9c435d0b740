"""Bounded, repeatable samples of labelled documents for fitting a model on the driver."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.words import text_slices


def fold(folds: int) -> Column:
    """Which of so many folds a document is in, from the CRC-32 of its doc_id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def smallest_hashes(rows: DataFrame, size: int) -> DataFrame:
    """The ``size`` rows with the smallest hashes of doc_id, or all if there are fewer.

    The number of rows tells which hashes can be among them, so every task hands on only its part of the sample.
    """
    places, hashed = 1 << 40, F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    share = (1.2 * size + 100) / max(rows.count(), 1)
    near = rows.filter(hashed < int(share * places)) if share < 1 else rows
    return near.orderBy(hashed, "doc_id").limit(size)


def _labelled_rows(documents: DataFrame, label: str, size: int) -> DataFrame:
    rows = documents.filter(F.col(label).isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), label)
    return smallest_hashes(rows, size)


def _texts_and_labels(table: pa.Table, label: str) -> tuple[pa.Array, list]:
    texts = table["text"].combine_chunks() if table.num_rows else pa.array([], pa.string())
    return texts.cast(pa.large_string()), table[label].to_pylist()


def labelled_sample(documents: DataFrame, label: str, size: int) -> tuple[pa.Array, list]:
    """Texts and labels of at most ``size`` rows whose label is not null: those with the smallest hashes of doc_id."""
    return _texts_and_labels(_labelled_rows(documents, label, size).toArrow().combine_chunks(), label)


def fit_in_task(documents: DataFrame, label: str, size: int, fit: Callable[[pa.Array, list], object]) -> object:
    """What ``fit`` makes of the same sample, made in one Spark task, so that the sample never takes the driver's memory."""
    rows = _labelled_rows(documents, label, size)
    empty = pa.table({"text": pa.array([], pa.string()), label: pa.array([], pa.int32())})

    def run(batches):
        tables = [pa.table(batch) for batch in batches]
        model = fit(*_texts_and_labels(pa.concat_tables(tables).combine_chunks() if tables else empty, label))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = rows.coalesce(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted.model) if fitted else fit(*_texts_and_labels(empty, label))


def score_documents(documents: DataFrame, score: Callable[[pa.Array], list[pa.Array]], columns: list[tuple[str, str]]) -> DataFrame:
    """Add what ``score`` returns for slices of whole texts, as columns of these names and types, to each doc_id."""
    names = ["doc_id", *(name for name, _ in columns)]

    def run(batches):
        for batch in batches:
            for at, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + len(texts)], *score(texts)], names)

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return texts.mapInArrow(run, ", ".join(["doc_id bigint", *map(" ".join, columns)]))
