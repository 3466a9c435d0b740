"""Product similarity search over a text-embedding index.

Documents and queries share one encoder (lexical feature hashing by default,
see ``larder.functions.text``). The index stores each document's integer
bucket sums, so a search reads vectors instead of embedding texts again.
Request vectors go to every task in batches of bounded size; each task
compares them with its part of the index block by block and hands on one
short list per request, and a per-request window keeps the overall top
``n_results``. What is shuffled grows with tasks times results, not with the
index times the requests.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import hashed_counts, hashed_embedding, unit_vector

RESULT_SCHEMA = ("request_id long, code string, document string, brand string, has_ingredients boolean, "
                 "distance double")
RESULT_COLUMNS = ("request_id", "rank", "code", "document", "brand", "has_ingredients", "distance")

# Request vectors sent to every task at once (10 MB); each further batch reads the index once more.
REQUESTS_PER_SCAN = 20000
# Request vectors compared with one Arrow batch of entries at a time.
REQUEST_BLOCK = 256


def search_documents(bronze: DataFrame) -> DataFrame:
    """Index documents of named products: text, brand and ingredient flag.

    NULL or empty ingredients read 'N/A' (yet ``has_ingredients`` is true
    for ''), and a NULL or empty brand reads 'Unknown'.
    """
    ingredients = F.col("ingredients_text")
    text = F.when(ingredients.isNull() | (ingredients == ""), F.lit("N/A")).otherwise(ingredients)
    brand = F.when(F.col("brands").isNull() | (F.col("brands") == ""), F.lit("Unknown")).otherwise(F.col("brands"))
    return bronze.where(F.col("product_name").isNotNull()).select(
        "code",
        F.concat(F.col("product_name"), F.lit(". Ingredients: "), text).alias("document"),
        brand.alias("brand"),
        ingredients.isNotNull().alias("has_ingredients"),
    )


def unindexed_documents(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Documents whose code the index does not hold yet (codes compared exactly)."""
    return docs.join(index.select("code"), "code", "left_anti")


def embed_documents(docs: DataFrame) -> DataFrame:
    """Add each document's vector, as bucket sums (``counts``, exact) and of unit length (``embedding``, array<float>)."""
    counted = docs.withColumn("counts", hashed_counts(F.col("document")))
    return counted.withColumn("embedding", unit_vector(F.col("counts")).cast("array<float>"))


def embed_with(df: DataFrame, encoder, text: str = "document", name: str = "vector",
               dimensions: int | None = None) -> DataFrame:
    """Add vectors from a user-supplied encoder, run on Arrow batches.

    ``encoder`` maps a list of texts to a 2-D array of floats (one row per
    text), for instance a sentence-embedding model loaded inside the task.
    It runs in ``mapInPandas``, so each task encodes whole batches and the
    model is loaded once per Python worker, not per row.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    schema = f"{fields}, `{name}` array<double>"

    def encode(batches):
        import numpy
        for pdf in batches:
            texts = pdf[text].fillna("").astype(str).tolist()
            out = numpy.asarray(encoder(texts), dtype=numpy.float64) if texts else numpy.zeros((0, dimensions or 0))
            norms = numpy.linalg.norm(out, axis=1, keepdims=True)
            unit = numpy.divide(out, norms, out=numpy.zeros_like(out), where=norms > 0)
            yield pdf.assign(**{name: list(unit)})

    return df.mapInPandas(encode, schema)


def squared_distances(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each vector (rows) and query (columns), added up in order of dimensions."""
    total = np.zeros((len(vectors), len(queries)))
    for i in range(vectors.shape[1]):
        total += (vectors[:, i, None] - queries[None, :, i]) ** 2
    return total


def rough_distances(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The same in single precision by one matrix product: much faster, and right to about six digits."""
    v, q = vectors.astype(np.float32), queries.astype(np.float32)
    return (v * v).sum(axis=1)[:, None] + (q * q).sum(axis=1)[None, :] - 2 * (v @ q.T)


def _nearest(entries: pd.DataFrame, ids, queries, depths, exact: bool) -> pd.DataFrame:
    """The nearest rows of one Arrow batch for every request."""
    vectors, codes = np.stack(entries["vector"].to_numpy()), entries["code"].to_numpy(dtype=object).astype(str)
    rows, owners, distances = [], [], []
    for at in range(0, len(queries), REQUEST_BLOCK):
        block = (squared_distances if exact else rough_distances)(vectors, queries[at : at + REQUEST_BLOCK])
        for j, depth in enumerate(np.minimum(depths[at : at + REQUEST_BLOCK], len(vectors))):
            if depth > 0:
                column = block[:, j]
                if exact:  # with all entries that tie with the last one
                    near = np.flatnonzero(column <= np.partition(column, depth - 1)[depth - 1])
                    distance = column[near]
                else:
                    near = np.argpartition(column, depth - 1)[:depth]
                    distance = squared_distances(vectors[near], queries[at + j][None])[:, 0]
                first = np.lexsort((codes[near], distance))[:depth]
                rows.append(near[first])
                owners.append(np.full(len(first), ids[at + j]))
                distances.append(distance[first])
    if not rows:
        return pd.DataFrame()
    found = entries.iloc[np.concatenate(rows)][["code", "document", "brand", "has_ingredients"]].reset_index(drop=True)
    found.insert(0, "request_id", np.concatenate(owners))
    return found.assign(distance=np.concatenate(distances))


def _search_batch(entries: DataFrame, requests: tuple, exact: bool) -> DataFrame:
    """One short list per task and request, for one batch of requests."""
    shared = entries.sparkSession.sparkContext.broadcast((
        np.array([r["request_id"] for r in requests], np.int64), np.array([r["vector"] for r in requests], np.float64),
        np.array([r["n_results"] for r in requests], np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, depths = shared.value
        depth_of, best = pd.Series(depths, index=ids), pd.DataFrame()
        for entries in batches:
            if len(entries):
                best = pd.concat([best, _nearest(entries, ids, queries, depths, exact)], ignore_index=True)
                if len(best):
                    best = best.sort_values(["request_id", "distance", "code"])
                    best = best[best.groupby("request_id").cumcount() < best["request_id"].map(depth_of)]
        if len(best):
            yield best

    return entries.mapInPandas(run, RESULT_SCHEMA)


def search_similar(index: DataFrame, requests: DataFrame, encoder=None, exact: bool = True) -> DataFrame:
    """For each request, its ``n_results`` nearest entries by squared L2 distance.

    ``index`` has code, document, brand, has_ingredients and, if its vectors
    are stored, ``counts`` (see :func:`embed_documents`); ``requests`` has
    request_id, query_text, n_results. Ties are broken by code; ranks start
    at 1. Vectors come from the lexical hashing encoder, or from ``encoder``
    (see :func:`embed_with`), for instance a pretrained sentence model.

    With ``exact`` off, candidates are picked in single precision by a matrix
    product. Returned distances are still exact, but of entries whose
    distances are equal to about six digits any may be returned.
    """
    base = ["code", "document", "brand", "has_ingredients"]
    if encoder is None:
        counts = F.col("counts") if "counts" in index.columns else hashed_counts(F.col("document"))
        entries = index.select(*base, unit_vector(counts).alias("vector"))
        vectors = requests.select("request_id", "n_results", hashed_embedding(F.col("query_text")).alias("vector"))
    else:
        entries = embed_with(index.select(*base), encoder, "document", "vector")
        asked = requests.select("request_id", "n_results", "query_text")
        vectors = embed_with(asked, encoder, "query_text", "vector").select("request_id", "n_results", "vector")
    return nearest_entries(entries, vectors, exact)


def nearest_entries(entries: DataFrame, requests: DataFrame, exact: bool = True) -> DataFrame:
    """The same for vectors of any encoder: both sides have a ``vector`` (array<double>) beside their other columns."""
    candidates = entries.sparkSession.createDataFrame([], RESULT_SCHEMA)
    for chunk in batched(requests.select("request_id", "vector", "n_results").toLocalIterator(), REQUESTS_PER_SCAN):
        candidates = candidates.unionByName(_search_batch(entries, chunk, exact))
    deepest = requests.agg(F.max("n_results")).first()[0] or 0
    return top_per_request(candidates.join(requests.select("request_id", "n_results"), "request_id"), int(deepest))


def top_per_request(scored: DataFrame, deepest: int) -> DataFrame:
    """Rank rows per request by (distance, code) and keep each request's ``n_results``.

    The constant bound ``deepest`` (the largest ``n_results``) lets Spark
    cut every request's rows to that many inside each task before the
    shuffle, so no task sorts all candidates of a request.
    """
    ranked = scored.withColumn(
        "rank", F.row_number().over(Window.partitionBy("request_id").orderBy("distance", "code")))
    return ranked.where(F.col("rank") <= F.lit(deepest)).where(F.col("rank") <= F.col("n_results")).select(
        *RESULT_COLUMNS)
