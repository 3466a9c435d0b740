"""Keyword search over products that also finds what a misspelt word means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import distinct_tokens

#: Shorter words are looked up only as they are.
LEAST_LETTERS = 3
#: Searches of up to so many words are answered from lists that they share; each has a list for every choice of its words.
SHARED_WORDS = 8


def one_letter_less(word: Column) -> Column:
    """The word, and the word with each of its letters left out: any two words one edit apart have one of these in common."""
    places = F.sequence(F.lit(1), F.char_length(word))
    shorter = F.transform(places, lambda at: F.concat(F.substring(word, F.lit(1), at - 1), F.substring(word, at + 1, F.char_length(word))))
    return F.array_distinct(F.concat(F.array(word), shorter))


def spelt_right(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(word, found): each distinct ``word`` itself if ``vocabulary`` has it, else the likeliest word one edit away.

    ``vocabulary`` has ``found`` and ``products``, how many products have it. An edit adds, removes or replaces one
    character. Of several such words the most frequent is taken, ties in binary order. Words without any are left out.
    """
    known = words.join(vocabulary, words["word"] == vocabulary["found"], "left_semi").select("word", F.col("word").alias("found"))
    unknown = words.where(F.char_length("word") >= LEAST_LETTERS).join(vocabulary, F.col("word") == F.col("found"), "left_anti")
    variants = unknown.select("word", F.explode(one_letter_less(F.col("word"))).alias("variant"))
    near = vocabulary.select("found", "products", F.explode(one_letter_less(F.col("found"))).alias("variant"))
    meant = variants.join(near, "variant").where(F.levenshtein("word", "found") == 1).groupBy("word").agg(
        F.min_by("found", F.struct(-F.col("products"), "found")).alias("found"))
    return known.unionByName(meant)


def choices(words: Column) -> Column:
    """Every choice of one or more of the words, each in the order given."""
    none = F.array(F.array().cast("array<string>"))
    every = F.aggregate(words, none, lambda found, word: F.concat(found, F.transform(found, lambda some: F.concat(some, F.array(word)))))
    return F.filter(every, lambda some: F.size(some) > 0)


def best_by_choices(searches: DataFrame, postings: DataFrame, most: int) -> DataFrame:
    """(words, code, matched): for each search, products among which are the ``most`` best, those with their right ``matched``.

    A product that has just some words of a search comes after all products that have these words too and a smaller code.
    So if it is among the best, it is among the first that have these words. Searches share these lists, and a product is
    looked at only for choices of words that it has, however many searches there are. ``words`` begin with the rarest.
    """
    chosen = searches.select("words", F.explode(choices(F.col("words"))).alias("some"))
    # A choice is looked up by its two rarest words; the others are compared after that.
    wanted = chosen.select("some").distinct().withColumn("rarest", F.sort_array(F.slice("some", 1, 2)))
    asked = searches.select(F.explode("words").alias("found")).distinct()
    having = postings.join(asked, "found").groupBy("code").agg(F.sort_array(F.collect_set("found")).alias("has"))
    pairs = F.flatten(F.transform("has", lambda word, at: F.transform(F.slice("has", at + 2, F.size("has")), lambda other: F.array(word, other))))
    rarest = F.explode(F.concat(F.transform("has", lambda word: F.array(word)), pairs))
    lists = having.select("code", "has", rarest.alias("rarest")).join(wanted, "rarest").where(
        F.forall(F.slice("some", F.lit(3), F.size("some")), lambda word: F.array_contains("has", word))).select("some", "code")
    # The fixed bound lets each task cut its lists before they are shuffled.
    first = lists.withColumn("place", F.row_number().over(Window.partitionBy("some").orderBy("code"))).where(F.col("place") <= F.lit(most))
    return chosen.join(first, "some").groupBy("words", "code").agg(F.max(F.size("some")).alias("matched"))


def keyword_search(products: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request, the ``n_results`` products that have most of its words; ties by code in binary order.

    ``products`` has code, product_name, brands and ingredients_text; ``requests`` has request_id, query_text and
    n_results. Requests that come to the same words are answered once. A request that finds nothing has no row.
    """
    text = F.concat_ws(" ", "product_name", "brands", "ingredients_text")
    postings = products.select("code", F.explode(distinct_tokens(text)).alias("found"))
    vocabulary = postings.groupBy("found").agg(F.count(F.lit(1)).alias("products"))

    asked = requests.select("request_id", "n_results", F.explode(distinct_tokens(F.col("query_text"))).alias("word"))
    spelling = spelt_right(asked.select("word").distinct(), vocabulary).join(vocabulary, "found")
    rarest_first = F.sort_array(F.collect_set(F.struct("products", "found")))["found"]
    meant = asked.join(spelling, "word").groupBy("request_id", "n_results").agg(rarest_first.alias("words"))

    most = requests.agg(F.coalesce(F.max("n_results"), F.lit(0))).first()[0]
    searches, shared = meant.select("words").distinct(), F.size("words") <= SHARED_WORDS
    counted = searches.where(~shared).select("words", F.explode("words").alias("found")).join(postings, "found").groupBy(
        "words", "code").agg(F.count(F.lit(1)).cast("int").alias("matched"))
    matches = best_by_choices(searches.where(shared), postings, most).unionByName(counted)
    rank = F.row_number().over(Window.partitionBy("words").orderBy(F.desc("matched"), "code"))
    best = matches.withColumn("rank", rank).where(F.col("rank") <= F.lit(most))
    answers = meant.join(best, "words").where(F.col("rank") <= F.col("n_results"))
    return answers.join(products.select("code", "product_name", "brands"), "code").select(
        "request_id", "rank", "code", "product_name", "brands", "matched")
