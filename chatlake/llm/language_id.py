"""Tell the language of whole documents with a small convolutional network over bytes.

The network looks at windows of fixed length: filters of several widths slide
over the bytes, the strongest response of each filter in a window is kept, and
a softmax layer turns these into language probabilities.  A document's
probabilities are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlake.llm.hashing import text_blocks

WINDOW = 256
FILTERS = 16  # of each width: 2, 3 and 4 bytes
SAMPLE_ROWS = 2000
UNKNOWN = "und"

# Letters without case, one class for digits, one for other ASCII, and every byte of other scripts.
CLASSES = 29 + 128
CLASS_OF = np.full(256, 28, dtype=np.int32)
CLASS_OF[[*b" \t\r\n\v\f\0"]] = 0
CLASS_OF[ord("a") : ord("z") + 1] = CLASS_OF[ord("A") : ord("Z") + 1] = np.arange(1, 27)
CLASS_OF[ord("0") : ord("9") + 1] = 27
CLASS_OF[128:] = np.arange(29, CLASSES)


@dataclass(frozen=True)
class LanguageModel:
    """Filter weights by width, offset and byte class, and the softmax layer."""

    languages: tuple[str, ...]
    filters: tuple[np.ndarray, ...]  # for width w: (w, CLASSES, FILTERS)
    bias: np.ndarray
    dense: np.ndarray
    offset: np.ndarray

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Each filter's response at each position: (windows, WINDOW - 3, 3 * FILTERS).

        A pair of neighbouring classes is one table row, so a filter of width
        four costs two look-ups.
        """
        two, three, four = self.filters
        pair = lambda f, k: (f[k][:, None] + f[k + 1][None]).reshape(CLASSES * CLASSES, FILTERS)
        first = np.concatenate([pair(two, 0), pair(three, 0), pair(four, 0)], axis=1)
        pairs = windows[:, :-1] * CLASSES + windows[:, 1:]
        n = windows.shape[1] - 3
        out = first[pairs[:, :n]]
        out[..., FILTERS : 2 * FILTERS] += three[2][windows[:, 2 : n + 2]]
        out[..., 2 * FILTERS :] += pair(four, 2)[pairs[:, 2:]]
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window of byte classes."""
        logits = np.maximum(self.responses(windows).max(axis=1) + self.bias, 0) @ self.dense + self.offset
        return softmax(logits)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block of texts, and how many each text has (one at least).

    A text's last window is filled up with blanks.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // WINDOW))
    flat = np.zeros(int(counts.sum()) * WINDOW, dtype=np.int32)
    shift = np.cumsum(counts) * WINDOW - counts * WINDOW - offsets[:-1]
    flat[np.arange(len(data)) + np.repeat(shift, sizes)] = CLASS_OF[data]
    return flat.reshape(-1, WINDOW), counts


def labelled_sample(
    documents: DataFrame, *, id_column: str, text_column: str, lang_column: str, rows: int = SAMPLE_ROWS
) -> DataFrame:
    """(lang, text): up to ``rows`` documents of each language, and of each up to two windows from inside its text.

    Documents are taken by the hash of their id.  Rows are ranked within 64
    hash groups of a language, so no task ranks a whole language.
    """
    key = F.xxhash64(F.col(id_column))
    size = 2 * WINDOW
    text = F.col(text_column)
    start = F.pmod(F.shiftright(key, 20), F.greatest(F.length(text) - size, F.lit(0)) + 1) + 1
    few = (
        documents.where(text.rlike(r"\p{L}") & F.col(lang_column).isNotNull())
        .select(
            F.col(lang_column).alias("lang"), key.alias("key"), F.pmod(key, F.lit(64)).alias("part"),
            text.substr(start.cast("int"), F.lit(size)).alias("text"),
        )
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy("key", "text")))
        .where(F.col("rank") <= -(-rows // 64))
    )
    return few.select("lang", "text")


def train(sample: DataFrame, *, steps: int = 250, batch: int = 256, rate: float = 0.01, seed: int = 7) -> LanguageModel | None:
    """Fit the network on a bounded (lang, text) sample; None if the sample is empty.

    Only the position where a filter responds most passes its error on, so a
    step touches few weights.  Adam with a fixed seed: equal samples give equal models.
    """
    rows = sample.orderBy("lang", "text").toArrow()
    if not rows.num_rows:
        return None
    languages, labels = np.unique(np.array(rows["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    windows, owners, done = [], [], 0
    for chunk in rows["text"].chunks:
        for start, data, offsets in text_blocks(chunk):
            cut, counts = cut_windows(data, offsets)
            windows.append(cut)
            owners.append(np.repeat(labels[done + start : done + start + len(counts)], counts))
        done += len(chunk)
    windows, owners = np.concatenate(windows), np.concatenate(owners)
    rng = np.random.default_rng(seed)
    share = len(owners) / (len(languages) * np.bincount(owners, minlength=len(languages)))
    chance = share[owners] / share[owners].sum()  # every language is drawn equally often

    widths = (2, 3, 4)
    weights = [rng.normal(0, 0.1, (w, CLASSES, FILTERS)).astype(np.float32) for w in widths]
    weights += [
        np.zeros(3 * FILTERS, np.float32),
        rng.normal(0, 0.1, (3 * FILTERS, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    ]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    column = np.arange(FILTERS)
    for step in range(1, steps + 1):
        picked = rng.choice(len(owners), batch, p=chance)
        x, y = windows[picked], owners[picked]
        model = LanguageModel(tuple(languages), tuple(weights[:3]), *weights[3:])
        found = model.responses(x)
        where = found.argmax(axis=1)
        pooled = np.take_along_axis(found, where[:, None], axis=1)[:, 0] + model.bias
        active = np.maximum(pooled, 0)
        error = softmax(active @ model.dense + model.offset)
        error[np.arange(batch), y] -= 1
        error /= batch
        back = (error @ model.dense.T) * (pooled > 0)
        slopes = []
        for k, w in enumerate(widths):
            part = slice(k * FILTERS, (k + 1) * FILTERS)
            slope = np.zeros((w, CLASSES, FILTERS), np.float32)
            for o in range(w):
                seen = np.take_along_axis(x, where[:, part] + o, axis=1)
                np.add.at(slope[o], (seen, column[None]), back[:, part])
            slopes.append(slope)
        slopes += [back.sum(axis=0), active.T @ error, error.sum(axis=0)]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for i, slope in enumerate(slopes):
            first[i] += 0.1 * (slope - first[i])
            second[i] += 0.01 * (slope * slope - second[i])
            weights[i] = weights[i] - pace * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-7)
    return LanguageModel(tuple(languages), tuple(w.astype(np.float32) for w in weights[:3]), *(w.astype(np.float32) for w in weights[3:]))


def predict(documents: DataFrame, model: LanguageModel | None, *, text_column: str = "text") -> DataFrame:
    """All columns plus ``lang_pred``, ``score`` and ``surest`` (0 to 1), from every window of the whole text.

    ``score`` is the mean probability of the language over all windows, which is
    low for a text in several languages; ``surest`` is the highest probability
    that any language has in any window.  A text that is null or has no letter,
    or any text without a model, is ``und`` with 0 for both.  Existing columns
    of these names are replaced.
    """
    kept = documents.drop("lang_pred", "score", "surest", "_has_letter").withColumn(
        "_has_letter", F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    )
    at = kept.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score, surest = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows), np.zeros(batch.num_rows)
            for start, data, offsets in text_blocks(batch.column(at), 1 << 18) if model else ():
                windows, counts = cut_windows(data, offsets)
                chances = np.concatenate([model.probabilities(windows[i : i + 64]) for i in range(0, len(windows), 64)])
                starts = np.cumsum(counts) - counts
                mean = np.add.reduceat(chances.astype(np.float64), starts) / counts[:, None]
                rows = slice(start, start + len(counts))
                best[rows], score[rows] = mean.argmax(axis=1), mean.max(axis=1)
                surest[rows] = np.maximum.reduceat(chances.max(axis=1), starts)
            known = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False).astype(bool) & (model is not None)
            names = np.array([*(model.languages if model else ()), UNKNOWN], dtype=object)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array(names[np.where(known, best, len(names) - 1)], pa.string()),
                    *(pa.array(np.where(known, np.minimum(sure, 1.0), 0.0), pa.float64()) for sure in (score, surest)),
                ],
                names=[*batch.schema.names[:-1], "lang_pred", "score", "surest"],
            )

    schema = kept.drop("_has_letter").schema.add("lang_pred", "string").add("score", "double").add("surest", "double")
    return kept.mapInArrow(run, schema)
