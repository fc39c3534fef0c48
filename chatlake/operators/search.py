"""Full-text search of messages: a stored index of words, and ranked answers from it alone.

The index has one row per message and word with how often the word occurs, and
one more per message whose word is null.  That one stands for the message
itself, so that an account's number and mean length of messages come from the
index too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.operators.ordering import RICH_KEY

WORD = r"[\p{L}\p{M}\p{Nd}]+"

# Weights of the BM25 formula: how soon further occurrences stop counting, and how much long messages lose.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75

# Shares of the work of one task: messages whose words it sorts, and index rows whose messages it scores.
MESSAGES_AT_ONCE = 100_000
ROWS_AT_ONCE = 500_000


def words(text: Column) -> Column:
    """The words of a text in lower case: longest runs of letters, marks and decimal digits."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.lower(w))


def word_index(rich: DataFrame) -> DataFrame:
    """The index rows ``account_id, word, n_here, n_words`` with the key and id of each message.

    They are dealt by ranges of account, word and message, so that the many rows of
    a common word lie in several files and a search skips the files of other words.
    Words are counted inside their message, and the number of ranges follows that of
    the messages, so no task holds more of a larger feed.
    """
    message = [*RICH_KEY, "account_id", "id"]
    sorted_words = rich.select(*message, "message").dropDuplicates(RICH_KEY).select(*message, F.sort_array(words(F.col("message"))).alias("words"))
    begins = lambda i: (i == 0) | (F.get("words", i) != F.get("words", i - 1))
    places = F.when(F.size("words") > 0, F.filter(F.sequence(F.lit(0), F.size("words") - 1), begins)).otherwise(F.array().cast("array<int>"))
    first = sorted_words.select(*message, "words", F.size("words").alias("n_words"), places.alias("first"))
    here = lambda at, k: F.coalesce(F.get("first", k + 1), F.col("n_words")) - at
    counted = F.transform("first", lambda at, k: F.struct(F.get("words", at).alias("word"), here(at, k).cast("long").alias("n_here")))
    itself = F.array(F.struct(F.lit(None).cast("string").alias("word"), F.lit(1).cast("long").alias("n_here")))
    order = ["account_id", "word", *RICH_KEY]
    return (
        first.select(*message, "n_words", F.explode(F.concat(counted, itself)).alias("w"))
        .select(*message, "n_words", "w.word", "w.n_here")
        .repartitionByRange(rich.count() // MESSAGES_AT_ONCE + 1, *order)
        .sortWithinPartitions(*order)
    )


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best messages of each ``account_id, query``, by BM25 over the account's own messages.

    Scores are summed as decimals, so that the order of summing never changes them,
    and rounded to 6 places; ties go by chat, delivery and position.
    """
    asked = queries.select("account_id", "query").distinct().withColumn("word", F.explode(F.array_distinct(words(F.col("query")))))
    accounts = (
        index.filter(F.col("word").isNull()).groupBy("account_id").agg(F.count(F.lit(1)).alias("messages"), F.avg("n_words").alias("mean_words"))
    )
    wanted = index.join(asked.select("account_id", "word").distinct(), ["account_id", "word"], "left_semi")
    holding = wanted.groupBy("account_id", "word").agg(F.count(F.lit(1)).alias("holding"))
    rarity = F.log(1 + (F.col("messages") - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    terms = asked.join(holding, ["account_id", "word"]).join(accounts, "account_id").withColumn("rarity", rarity)
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.col("mean_words")
    weight = F.col("rarity") * (SATURATION + 1) * F.col("n_here") / (F.col("n_here") + SATURATION * length)
    scored = (
        wanted.join(terms, ["account_id", "word"])
        .select("account_id", "query", *RICH_KEY, "id", weight.cast("decimal(28,18)").alias("weight"))
        .repartition(index.count() // ROWS_AT_ONCE + 1, *RICH_KEY)
        .groupBy("account_id", "query", *RICH_KEY, "id")
        .agg(F.round(F.sum("weight"), 6).cast("double").alias("score"))
    )
    best = Window.partitionBy("account_id", "query").orderBy(F.desc("score"), "chat_id", "source_file", "msg_pos")
    return (
        scored.withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("account_id", "query", "rank", "chat_id", "source_file", "msg_pos", "id", "score")
    )
