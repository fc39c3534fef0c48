"""The corpus jobs as functions of ``(spark, folder)`` over the tables documents, pages, embeddings and benchmark."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlake.llm.decontamination import find_passages
from chatlake.llm.encoding import encode_and_check
from chatlake.llm.html_text import extract_text
from chatlake.llm.language_id import labelled_sample, predict, train
from chatlake.llm.language_model import learn, score_texts
from chatlake.llm.near_duplicates import near_duplicates
from chatlake.llm.pieces import Pieces
from chatlake.llm.repeats import cut_repeats
from chatlake.llm.token_counts import count_tokens
from chatlake.llm.url_filter import judge_urls
from chatlake.llm.vector_index import nearest_neighbours
from chatlake.session import prepare

TOKENIZER_FILE = "piece_bpe_32k.model"
URL_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{folder}/{name}.parquet")


def tokenizer(path: str | None = None) -> Pieces:
    """The tokenizer file at ``path``, or the default one in the folder that TOKENIZER_DIR names."""
    return Pieces.load(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


def remainder(divisor: int):
    """CRC-32 of the document id as text, modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a language model of the corpus; every seventh fold is held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(remainder(7) == 2, F.lit(False))
    scored = score_texts(documents, learn(documents.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each group stays."""
    return near_duplicates(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Characters and tokens of every document."""
    return count_tokens(table(spark, folder, "documents"), tokenizer())


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the same text."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return encode_and_check(documents, tokenizer()).drop("text")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    cut = cut_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["length"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    found = find_passages(table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages may be used, by URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    return extract_text(table(spark, folder, "pages").select("page_id", "url", "html"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; every fourth fold is held out of training."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    sample = labelled_sample(documents.where(~held_out), id_column="doc_id", text_column="text", lang_column="lang")
    found = predict(documents.select("doc_id", "text"), train(sample))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
