"""Stages of the corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose():
    """A function for made-up text of a language, each of which has letters of its own."""
    rng = random.Random(5)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno", "dd": "pqrst"}
    return lambda lang, n: "".join(rng.choice(letters[lang] + " ") for _ in range(n))


def test_clean_documents_pass_the_language_stage(spark, prose):
    langs = ["aa", "bb", "cc", "dd"]
    rows = [(i, prose(langs[i % 4], 600), langs[i % 4]) for i in range(200)]
    # Made-up texts: equal parts of four languages, very short ones, and three without a letter.
    mixed = "".join(prose(lang, 1024) for lang in langs)
    odd = [(1000, mixed, None), *((1001 + i, t, None) for i, t in enumerate("vwxyz")), (2000, "12 34", None), (2001, "", None), (2002, None, None)]
    docs = spark.createDataFrame([(*r, "s", 1) for r in rows + odd], COLUMNS)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [*range(200), *range(1000, 1006)]


def test_documents_without_any_label_pass_the_language_stage(spark, prose):
    # Made-up rows.
    docs = spark.createDataFrame([(1, prose("aa", 300), None, "s", 1), (2, "12 34", None, "s", 1), (3, None, None, "s", 1)], COLUMNS)
    assert [r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"w{i}" for i in range(60))
    # Made-up rows: a near copy, a repeated row, a repeated row without an id, and two without words.
    rows = [(1, long), (2, long + " x"), (3, "other text"), (3, "other text"), (None, "no id"), (None, "no id"), (5, None), (6, "")]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], COLUMNS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [(0, "no id"), (1, long), (3, "other text"), (5, None), (6, "")]


def test_documents_that_share_four_fifths_are_near_copies(spark):
    words = [f"w{i}" for i in range(60)]
    # Made-up texts of 56 shingles and 12 or 16 more: similarities of 0.82 and 0.78.
    more = lambda mark, n: " ".join([f"{mark}{w}" for w in words] + [f"{mark}x{i}" for i in range(n)])
    rows = [(1, more("a", 0)), (2, more("a", 12)), (3, more("b", 0)), (4, more("b", 16))]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], COLUMNS)
    assert sorted(r.doc_id for r in corpus_pipeline.one_of_each_group(spark, docs, "").collect()) == [1, 3, 4]


def test_repeated_passages_are_cut(spark):
    # Made-up passages: the second one ends in the first byte of a character that the cut splits.
    passage = "".join(chr(97 + i * i % 26) + str(i) for i in range(60))
    rows = [(1, passage + "é"), (2, "own words " + passage + "è end"), (3, passage), (4, None), (5, ""), (6, "own words")]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], COLUMNS)
    kept = corpus_pipeline.without_repeats(spark, docs, "")
    assert kept.columns == docs.columns
    got = {r.doc_id: (r.text, r.n_chars) for r in kept.collect()}
    assert got[1] == (passage + "é", len(passage) + 1)
    assert got[2] == ("own words  end", 14)
    assert 3 not in got and got[6] == ("own words", 9)
    assert set(got) == {1, 2, 4, 5, 6}


def test_documents_with_benchmark_passages_go(spark, tmp_path):
    # Made-up benchmark items and documents; the last one holds too small a share of an item.
    item = " ".join(f"q{i}" for i in range(13))
    spark.createDataFrame([("i1", item), ("i2", None), ("i3", "")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    long = " ".join(f"w{i}" for i in range(300))
    rows = [(1, f"So: {item.upper()}!"), (2, item[:-4]), (3, None), (4, ""), (5, f"{long} {item}")]
    docs = spark.createDataFrame([(*r, "en", "s", 1) for r in rows], COLUMNS)
    kept = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]


def test_texts_become_tokens(spark):
    # Made-up rows.
    docs = spark.createDataFrame([(1, "Some words.", "en", "s", 1), (1, "Some words.", "en", "s", 1), (2, "", "en", "s", 1)], COLUMNS)
    kept = corpus_pipeline.as_tokens(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, len(r.token_ids) > 0) for r in kept) == [(1, "Some words.", True), (1, "Some words.", True), (2, "", False)]
