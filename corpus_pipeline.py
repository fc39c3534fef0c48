"""From raw documents to token ids: the stages that clean a training corpus, in order.

Each stage takes (spark, docs, folder) and returns what it keeps, with the
columns of ``documents``; the last one adds the token ids.  ``run`` stores the
result of every stage before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm import language_id, near_duplicates, queries, repeats
from chatlake.llm.decontamination import find_passages
from chatlake.llm.encoding import encode_and_check
from chatlake.llm.storage import stored

NEARLY_THE_SAME = 80  # hundredths of their shingles that two documents share at least to be near copies
LEAST_SURE = 0.4  # a text without any window in which some language is likelier than this is noise
LEAST_JUDGED = 20  # characters; the language of shorter texts is often unclear even if they are clean


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that nowhere look like a language the labels name.

    Short documents, and all if there are no labels to learn from, only need a letter.
    """
    sample = language_id.labelled_sample(docs, id_column="doc_id", text_column="text", lang_column="lang")
    model = language_id.train(sample)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(docs, model)
    sure = (F.col("surest") >= LEAST_SURE) | (F.length("text") < LEAST_JUDGED)
    return found.where((F.col("lang_pred") != language_id.UNKNOWN) & sure).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents with nearly the same text, keep the one with the smallest id."""
    # A struct equals another one with the same null, so one shuffle by it serves both the join and the repeated rows.
    key = F.struct("doc_id").alias("_key")
    kept = near_duplicates.near_duplicates(docs, percent=NEARLY_THE_SAME).where("kept").select(key)
    return docs.select("*", key).join(kept, "_key", "left_semi").dropDuplicates(["_key", "text"]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; drop documents of which nothing is left.

    A cut can fall inside a character; what is left of it goes too.
    """
    cut = repeats.cut_repeats(docs)
    left = F.col("kept").cast("string")
    text = F.when(F.is_valid_utf8(left), left).otherwise(F.replace(F.make_valid_utf8(left), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit("")))
    cut = cut.withColumn("text", text).where((F.size("removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = find_passages(docs, queries.table(spark, folder, "benchmark"))
    return found.where("not contaminated").select(*docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of every text that they spell again exactly."""
    coded = encode_and_check(docs, queries.tokenizer())
    return coded.where("round_trip").drop("round_trip")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
