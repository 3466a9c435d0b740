"""Search jobs: keep the similarity index current and answer search requests."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import keyword_search, search, semantic
from larder.operators.silver import silver_products
from larder.plans.reference_sql import SILVER_PRODUCTS_SQL
from larder.sources.files import read_table, write_version
from larder.sources.state import State

logger = logging.getLogger(__name__)

INDEX_COLUMNS = ("code", "document", "brand", "has_ingredients")
#: How much a word of the ingredients counts beside one of the product's name, in a search by meaning.
INGREDIENT_SHARE = 0.1

# Reference SQL (DuckDB) for the index update, including the hashed embedding.
_TOKENS = r"list_filter(regexp_split_to_array(lower(coalesce(document, '')), '[^\pL\pN]+'), lambda t: t <> '')"
_PAIRS = (f"list_transform({_TOKENS}, lambda t: {{'b': CAST(CAST('0x' || substr(md5(t), 1, 8) AS UBIGINT) % 64 AS INTEGER), "
          "'s': CASE WHEN CAST('0x' || substr(md5(t), 9, 2) AS INTEGER) % 2 = 0 THEN 1 ELSE -1 END})")
_COUNTS = "list_transform(range(64), lambda i: coalesce(list_sum(list_transform(list_filter(pairs, lambda p: p.b = i), " \
          "lambda p: p.s)), 0))"

INDEX_NEW_PRODUCTS_SQL = f"""
WITH docs AS (
  SELECT code,
         product_name || '. Ingredients: ' || CASE WHEN ingredients_text IS NULL OR ingredients_text = '' THEN 'N/A'
                                                  ELSE ingredients_text END AS document,
         CASE WHEN brands IS NULL OR brands = '' THEN 'Unknown' ELSE brands END AS brand,
         ingredients_text IS NOT NULL AS has_ingredients
  FROM catalog_products
  WHERE product_name IS NOT NULL AND code NOT IN (SELECT code FROM indexed_products)),
p AS (SELECT *, {_PAIRS} AS pairs FROM docs),
c AS (SELECT *, {_COUNTS} AS counts FROM p),
n AS (SELECT *, sqrt(list_sum(list_transform(counts, lambda x: x * x))) AS norm FROM c)
SELECT code, document, brand, has_ingredients,
       list_transform(counts, lambda x: CAST(CASE WHEN norm > 0 THEN x / norm ELSE 0.0 END AS FLOAT)) AS embedding
FROM n
"""


def _embedding_sql(text: str) -> str:
    pairs = _PAIRS.replace("coalesce(document, '')", f"coalesce({text}, '')")
    counts = _COUNTS.replace("pairs", f"({pairs})")
    return (f"(SELECT list_transform(c, lambda x: CASE WHEN nrm > 0 THEN x / nrm ELSE 0.0 END) "
            f"FROM (SELECT c, sqrt(list_sum(list_transform(c, lambda x: x * x))) AS nrm "
            f"FROM (SELECT {counts} AS c)))")


SEARCH_SIMILAR_PRODUCTS_SQL = f"""
WITH idx AS (
  SELECT code, document, brand, has_ingredients FROM indexed_products
  UNION ALL SELECT code, document, brand, has_ingredients FROM ({INDEX_NEW_PRODUCTS_SQL})),
e AS (SELECT *, {_embedding_sql('document')} AS v FROM idx),
q AS (SELECT request_id, n_results, {_embedding_sql('query_text')} AS v FROM search_requests),
d AS (SELECT q.request_id, q.n_results, e.code, e.document, e.brand, e.has_ingredients,
             list_reduce(list_transform(range(64), lambda i: (q.v[i + 1] - e.v[i + 1]) * (q.v[i + 1] - e.v[i + 1])),
                         lambda a, b: a + b) AS distance
      FROM q CROSS JOIN e),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, code) AS rank FROM d)
SELECT request_id, CAST(rank AS INTEGER) AS rank, code, document, brand, has_ingredients, distance
FROM r WHERE rank <= n_results
"""


_WORDS = r"list_distinct(list_filter(regexp_split_to_array(lower({0}), '[^\pL\pN]+'), lambda w: w <> ''))"

KEYWORD_SEARCH_PRODUCTS_SQL = f"""
WITH p AS (SELECT code, product_name, brands, unnest({_WORDS.format("concat_ws(' ', product_name, brands, ingredients_text)")}) AS word
           FROM ({SILVER_PRODUCTS_SQL})),
v AS (SELECT word, count(*) AS n FROM p GROUP BY word),
q AS (SELECT request_id, n_results, unnest({_WORDS.format("query_text")}) AS word FROM search_log),
u AS (SELECT DISTINCT word FROM q WHERE word NOT IN (SELECT word FROM v) AND length(word) >= 3),
near AS (SELECT u.word, v.word AS found FROM u JOIN v ON levenshtein(u.word, v.word) = 1
         QUALIFY row_number() OVER (PARTITION BY u.word ORDER BY v.n DESC, v.word) = 1),
meant AS (SELECT DISTINCT q.request_id, q.n_results, coalesce(near.found, q.word) AS word FROM q LEFT JOIN near USING (word)),
m AS (SELECT request_id, n_results, code, product_name, brands, CAST(count(*) AS INTEGER) AS matched
      FROM meant JOIN p USING (word) GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY matched DESC, code) AS INTEGER) AS rank FROM m)
SELECT request_id, rank, code, product_name, brands, matched FROM r WHERE rank <= n_results
"""


@dataclass
class IndexUpdate:
    index: DataFrame
    path: str
    added: DataFrame
    existing: int
    added_count: int
    total: int


def update_index(bronze: DataFrame, index: DataFrame, location: str | None = None) -> IndexUpdate:
    """Append the bronze products that the index lacks; others stay as they are.

    An index with stored vectors, at ``location``, gets only the new entries.
    One without is written there with its vectors first, to a new folder.
    """
    spark = bronze.sparkSession
    stored = "counts" in index.columns
    columns = [*INDEX_COLUMNS, "counts", "embedding"]
    existing = index.count()
    new = search.embed_documents(search.unindexed_documents(search.search_documents(bronze), index)).select(*columns)
    added = spark.read.parquet(write_version(new, "index_entries"))
    path = location if stored else write_version(search.embed_documents(index).select(*columns), "index", location)
    added.write.mode("append").parquet(path)
    added_count = added.count()
    return IndexUpdate(spark.read.parquet(path), path, added, existing, added_count, existing + added_count)


def _updated_index(spark: SparkSession, folder: str, state: str | None) -> IndexUpdate:
    """Bring the index up to date: the one in the state folder, or a new one from the given entries."""
    bronze, given = read_table(spark, folder, "catalog_products"), read_table(spark, folder, "indexed_products")
    if state is None:
        return update_index(bronze, given)
    kept = State(spark, state)
    path = kept.current("index")
    if path:
        return update_index(kept.table("bronze", bronze), spark.read.parquet(path), path)
    update = update_index(kept.table("bronze", bronze), given, kept.location("index"))
    kept.switch("index", update.path)
    return update


def index_new_products(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Add new products to the index and return their entries; the log tells existing, added and total entries.

    With a ``state`` folder the index there grows from run to run.
    """
    update = _updated_index(spark, folder, state)
    logger.info("search index: %d existing, %d added, %d in total", update.existing, update.added_count, update.total)
    return update.added.select(*INDEX_COLUMNS, "embedding")


def current_index(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The index that the last update left in the state folder; without one, given entries plus those an update would add."""
    path = State(spark, state).current("index") if state else None
    if path:
        return spark.read.parquet(path)
    indexed = read_table(spark, folder, "indexed_products")
    new = search.unindexed_documents(search.search_documents(read_table(spark, folder, "catalog_products")), indexed)
    return indexed.select(*INDEX_COLUMNS).unionByName(new.select(*INDEX_COLUMNS))


def search_similar_products(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The nearest entries of each search request."""
    return search.search_similar(current_index(spark, folder, state), read_table(spark, folder, "search_requests"))


def approx_search_similar(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The same with candidates picked in single precision, for large indexes."""
    return search.search_similar(current_index(spark, folder, state), read_table(spark, folder, "search_requests"),
                                 exact=False)


def semantic_search_products(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The entries nearest in meaning to each search request, by the vectors of a pretrained encoder.

    The encoder is the table ``encoder_tokens``. Words of a product's name count more than those of its ingredients. A
    request without any word that the encoder can place finds nothing.
    """
    encoder, requests = read_table(spark, folder, "encoder_tokens"), read_table(spark, folder, "search_requests")
    index = current_index(spark, folder, state)
    name, ingredients = (F.split_part("document", F.lit(". Ingredients: "), F.lit(n)) for n in (1, 2))
    texts = index.select("code", name.alias("name"), ingredients.alias("ingredients"))
    vectors = semantic.encode_texts(texts, "code", {"name": 1.0, "ingredients": INGREDIENT_SHARE}, encoder)
    entries = index.select(*INDEX_COLUMNS).join(vectors, "code")
    asked = semantic.encode_texts(requests, "request_id", {"query_text": 1.0}, encoder)
    return search.nearest_entries(entries, asked.join(requests.select("request_id", "n_results"), "request_id"))


def keyword_search_products(spark: SparkSession, folder: str) -> DataFrame:
    """Canadian products that have most words of each typed search, misspelt words included."""
    products = silver_products(read_table(spark, folder, "catalog_products"))
    return keyword_search.keyword_search(products, read_table(spark, folder, "search_log"))
