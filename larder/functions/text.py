"""Text tokens and the lexical embedding used by similarity search.

The embedding is signed feature hashing: each lower-cased token is hashed
with md5; eight hex digits pick one of 64 buckets and the next two pick the
sign; bucket sums are divided by their Euclidean norm (a text with no token
stays the zero vector). It is computed with built-in column functions, so it
runs inside whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIMENSIONS = 64

# Separators: anything that is not a Unicode letter or digit.
_SEPARATORS = r"[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Maximal runs of Unicode letters or digits of the lower-cased text."""
    return F.filter(F.split(F.lower(text), _SEPARATORS), lambda t: t != F.lit(""))


def distinct_tokens(text: Column) -> Column:
    return F.array_distinct(tokens(text))


def _bucket_and_sign(token: Column) -> Column:
    digest = F.md5(F.encode(token, "UTF-8"))
    bucket = F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(DIMENSIONS))
    sign = F.when(F.pmod(F.conv(F.substring(digest, 9, 2), 16, 10).cast("int"), F.lit(2)) == 0, 1).otherwise(-1)
    return F.struct(bucket.cast("int").alias("b"), sign.alias("s"))


def _token_pairs(text: Column) -> Column:
    return F.transform(tokens(F.coalesce(text, F.lit(""))), _bucket_and_sign)


def _add_token(acc: Column, p: Column) -> Column:
    return F.transform(acc, lambda x, i: x + F.when(i == p["b"], p["s"]).otherwise(F.lit(0)))


def hashed_counts(text: Column) -> Column:
    """The 64 signed bucket sums of a text, as array<int>.

    One fold over the tokens adds each token's sign to its bucket, so every
    token is hashed exactly once.
    """
    return F.aggregate(_token_pairs(text), F.array_repeat(F.lit(0), DIMENSIONS), _add_token)


def unit_vector(counts: Column) -> Column:
    """Bucket sums divided by their Euclidean norm, as array<double>; all zeros stay zeros."""
    # The norm is computed once per row (array_repeat evaluates it once),
    # not once per element as a reference inside the lambda would be.
    norm = F.sqrt(F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, x: a + x * x).cast("double"))
    return F.zip_with(counts, F.array_repeat(norm, DIMENSIONS),
                      lambda x, n: F.when(n > 0, x.cast("double") / n).otherwise(F.lit(0.0)))


def hashed_embedding(text: Column) -> Column:
    """Unit-length array<double> of 64 values; the zero vector when no token."""
    return F.aggregate(_token_pairs(text), F.array_repeat(F.lit(0), DIMENSIONS), _add_token, unit_vector)
