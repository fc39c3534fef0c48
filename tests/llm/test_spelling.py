"""Spelling variants against a comparison of all words."""

import random
from collections import Counter

import pytest

from chatlake.llm.spelling import SLICE_BLOCKS, count_words, spelling_forms


def one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def counts():
    """Made-up words of few letters, so that many are close, with counts that differ widely and ties."""
    rng = random.Random(4)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(1, 7))) for _ in range(500)}
    words |= {"x" * n for n in (40, 41, 42)} | {"😀a", "a"}
    return {w: rng.choice([1, 2, 2, 5, 20, 30, 300, 5000, 10**6]) for w in sorted(words)}


@pytest.mark.parametrize("slice_blocks", [SLICE_BLOCKS, 50])
def test_forms_equal_a_comparison_of_all_words(spark, counts, slice_blocks):
    forms, want = {}, []
    for word, n in counts.items():
        near = [other for other in counts if one_letter_apart(word, other)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 10 * n else None, len(near))
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        want.append((word, form, root, counts[word], n_near, counts[form] if form else None))
    table = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    got = sorted(tuple(r) for r in spelling_forms(table, slice_blocks=slice_blocks).collect())
    assert got == sorted(want)
    assert any(r[1] and r[1] != r[2] for r in got)


def test_words_are_runs_of_letters(spark):
    # Made-up texts.
    texts = ["Grüßend GRÜßEND grüßend", "abcdefg1abcdefg", "short words", None, "", "Éabcdefg éabcdefg", "abcdefgh" * 500]
    rows = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    runs = Counter({"grüßend": 2, "grÜßend": 1, "abcdefg": 2, "Éabcdefg": 1, "éabcdefg": 1, "abcdefgh" * 500: 1})
    assert {tuple(r) for r in count_words(rows, least_count=1).collect()} == set(runs.items())
    assert {tuple(r) for r in count_words(rows).collect()} == {("grüßend", 2), ("abcdefg", 2)}


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []
