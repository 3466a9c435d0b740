"""Text vectors from a pretrained encoder that comes as a table of tokens, each with a weight and a vector.

A text's vector is the weighted sum of its distinct words' vectors, of unit length. Words that the encoder lacks, such as
misspelt ones and inflections, take the vector of the known token they share most letters with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import distinct_tokens

#: Least share of common three-letter pieces with a known token for a word to take its vector.
LEAST_ALIKE = 0.5


def letter_pieces(word: Column) -> Column:
    """Distinct runs of three letters of a word, with marks at its ends; accents do not count."""
    plain = F.translate(word, "àâäáãåçéèêëíìîïñóòôöõúùûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy")
    marked = F.concat(F.lit("^"), plain, F.lit("$"))
    return F.array_distinct(F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(marked) - 2, F.lit(1))),
                                        lambda at: F.substring(marked, at, F.lit(3))))


def word_vectors(words: DataFrame, encoder: DataFrame) -> DataFrame:
    """For each distinct ``word`` that the encoder knows or has a similar token for: its ``vector``, times its weight.

    Unknown words meet tokens on their pieces. The token with the largest share of common pieces stands in, ties by the
    smaller token, and counts the less the fewer pieces it shares.
    """
    weighted = encoder.select("token", F.transform("vector", lambda x: x.cast("double") * F.col("weight")).alias("vector"))
    known = words.join(weighted, words["word"] == weighted["token"]).select("word", "vector")
    pieces = lambda df, name: df.select(name, F.size(letter_pieces(F.col(name))).alias(f"{name}_size"), F.explode(letter_pieces(F.col(name))).alias("piece"))
    unknown = words.join(encoder, words["word"] == encoder["token"], "left_anti")
    shared = pieces(unknown, "word").join(pieces(encoder, "token"), "piece").groupBy("word", "token").agg(
        (2 * F.count(F.lit(1)) / (F.first("word_size") + F.first("token_size"))).alias("alike"))
    best = shared.where(F.col("alike") >= LEAST_ALIKE).groupBy("word").agg(
        F.min_by(F.struct("token", "alike"), F.struct(-F.col("alike"), "token")).alias("best")).select("word", "best.*")
    near = best.join(weighted, "token").select("word", F.transform("vector", lambda x: x * F.col("alike")).alias("vector"))
    return known.unionByName(near)


def encode_texts(texts: DataFrame, key: str, parts: dict[str, float], encoder: DataFrame) -> DataFrame:
    """(key, vector) for each row of ``texts`` with a word that has a vector; ``key`` must be unique.

    ``parts`` names the text columns and how much the words of each count. A word in several parts counts for each.
    """
    found = F.array(*[F.struct(F.lit(float(share)).alias("share"), distinct_tokens(F.coalesce(column, F.lit(""))).alias("words"))
                      for column, share in parts.items()])
    words = texts.select(key, F.inline(found)).select(key, "share", F.explode("words").alias("word"))
    vectors = word_vectors(words.select("word").distinct(), encoder)
    size = encoder.agg(F.max(F.size("vector"))).first()[0] or 0
    sums = F.array(*[F.sum(F.col("share") * F.get("vector", F.lit(i))) for i in range(size)])
    total = words.join(vectors, "word").groupBy(key).agg(sums.alias("total"))
    norm = F.sqrt(F.aggregate("total", F.lit(0.0), lambda a, x: a + x * x))
    return total.withColumn("norm", norm).where("norm > 0").select(key, F.transform("total", lambda x: x / F.col("norm")).alias("vector"))
