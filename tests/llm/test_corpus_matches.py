"""Duplicates, repeats, benchmark passages, neighbours and text scores against plain Python."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlake.llm import language_model
from chatlake.llm.decontamination import find_passages
from chatlake.llm.language_model import learn, score_texts
from chatlake.llm.near_duplicates import near_duplicates
from chatlake.llm.repeats import cut_repeats
from chatlake.llm.vector_index import nearest_neighbours


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near copies, exact copies, shared and periodic passages, odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    shared = " ".join(word() for _ in range(60))
    found = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice([3, 40, 120]))]
        found.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            copy = list(words)
            copy[rng.randrange(len(copy))] = word()
            found.append(" ".join(copy))
        found.append(f"{word()} {shared} {word()}")
    return [*found, found[0], "", None, " \n", "one", "One", "ab " * 200, "x" * 350, "y" * 99]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(3)


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    got = [tuple(r) for r in near_duplicates(frame(spark, texts)).orderBy("doc_id").collect()]
    assert got == [(i, len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))]


def test_repeats_equal_a_scan_of_all_strings(spark, texts):
    seen, want = {}, []
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if seen.setdefault(data[at : at + 100], (i, at)) != (i, at):
                gone[at : at + 100] = True
        want.append((i, int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    rows = cut_repeats(frame(spark, texts)).orderBy("doc_id").collect()
    assert [(r.doc_id, sum(s.length for s in r.removed), bytes(r.kept)) for r in rows] == want
    assert sum(w[1] for w in want) > 1000


def test_a_row_that_is_there_twice_keeps_its_text(spark):
    rows = spark.createDataFrame([(1, "q" * 40 + "r" * 80), (1, "q" * 40 + "r" * 80)], "doc_id long, text string")
    assert [len(r.kept) for r in cut_repeats(rows).collect()] == [120, 120]


@pytest.mark.parametrize("item_bytes", [1 << 20, 200])
def test_passages_equal_a_scan_of_all_windows(spark, texts, item_bytes):
    items = {7: " ".join((texts[0] or "").split()[:20]), 10: texts[1], 8: "zz yy", 9: "one", 11: None}
    items |= {20 + i: t for i, t in enumerate(texts[5:12])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items.items():
        words = (text or "").split()
        size = min(13, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(str(item))
    want = []
    for i, text in enumerate(texts):
        words, hit, found = (text or "").lower().split(), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    found |= windows[tuple(words[at : at + size])]
        want.append((i, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    rows = find_passages(frame(spark, texts), benchmark, item_bytes=item_bytes).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows] == want


def test_neighbours_equal_a_full_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (601, [0.0] * 8), (602, [math.nan] * 8), (603, [None] * 8), (0, vectors[0].tolist())]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, neighbours=5)
    got = defaultdict(list)
    for r in found.orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    want = {}
    for q in range(0, 600, 20):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        want[q] = np.argsort(-scores, kind="stable")[:5].tolist()
    assert got == want
    assert nearest_neighbours(spark.createDataFrame(rows[600:604], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_neighbours_are_found_among_scattered_vectors_and_many_copies(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 64))
    vectors[rng.permutation(6000)[:2000]] = vectors[0]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest_neighbours(frame, F.col("vec_id") % 20 == 0, least_visited=100).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = []
    for q in range(0, 6000, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        want = np.argsort(-scores, kind="stable")[:20].tolist()
        hits.append(len(set(want) & set(got[q])) / 20)
        if (vectors[q] == vectors[0]).all():
            assert got[q] == want
    assert len(got) == 300 and np.mean(hits) >= 0.9


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_follow_the_smoothing_formula(spark, texts, order, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD_CHARACTERS", 5000)
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    runs = lambda t: [tuple([*[0] * (order - 1), *t][i : i + order]) for i in range(len(t))]
    seen, counts = Counter(), {order: Counter()}
    for t in tokens[:60]:
        seen.update(t)
        counts[order].update(runs(t))
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(run[1:] for run in counts[length + 1])
    follows = defaultdict(list)
    for length in range(2, order + 1):
        for run, n in counts[length].items():
            follows[run[:-1]].append(n)

    def discounts(counts):
        one, two, three, four = (sum(c == k for c in counts) for k in (1, 2, 3, 4))
        if not (one and two and three and four):
            return 0, 0.5, 1.0, 1.5
        y = one / (one + 2 * two)
        raw = 1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three
        return 0, *(min(max(d, 0.05), k) for k, d in enumerate(raw, start=1))

    less = {length: discounts(c.values()) for length, c in counts.items()}
    pairs = len(counts[2])
    spare = sum(less[1][min(n, 3)] for n in counts[1].values()) / pairs

    def chance(run):
        n, d = counts[len(run)][run], less[len(run)]
        if len(run) == 1:
            return (n - d[min(n, 3)]) / pairs + spare / (len(seen) + 1)
        after = follows.get(run[:-1])
        if not after:
            return chance(run[1:])
        return (n - d[min(n, 3)]) / sum(after) + sum(d[min(c, 3)] for c in after) / sum(after) * chance(run[1:])

    documents = frame(spark, texts)
    for r in score_texts(documents, learn(documents.where("doc_id < 60"), order=order)).collect():
        t = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(t), sum(seen[w] > 0 for w in t), sum(seen.values()))
        assert r.score == pytest.approx(sum(math.log10(chance(run)) for run in runs(t)))
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (sum(seen.values()) + len(seen) + 1)) for w in t))


def test_longest_runs_take_half_a_byte_for_their_counts(tmp_path):
    """Frequent counts share a byte with a neighbour's; rare ones are kept beside them."""
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 200_001).astype(np.uint64))
    counts = np.ones((len(keys), 1), np.int64)
    counts[::100, 0] = np.arange(len(counts[::100])) % 40 + 1
    path = tmp_path / "runs"
    language_model.RunFile.of(keys, counts, 3).save(str(path))
    assert path.stat().st_size - 4 * (1 << language_model.BUCKET_BITS) < 4.6 * len(keys)
    asked = np.concatenate([keys[::-1], keys[:1] + np.uint64(1)])
    found = language_model.RunFile.open(str(path), 3).look_up(asked, 3)
    assert found.tolist() == [*counts[::-1].tolist(), [0]]


def test_a_model_of_no_texts_scores_every_text(spark, tmp_path):
    # Made-up rows.
    rows = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    model = language_model.learn(rows.limit(0), folder=str(tmp_path))
    got = {r.doc_id: r for r in language_model.score_texts(rows, model).collect()}
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens, got[i].base_score) for i in (1, 2)] == [(3, 0, 0, 0.0), (1, 0, 0, 0.0)]
    assert all(np.isfinite(r.score) for r in got.values())
    assert language_model.score_texts(rows.limit(0), model).count() == 0
