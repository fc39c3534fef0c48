"""A SentencePiece vocabulary as a unigram model: best segmentation of a text by Viterbi search.

Every piece has a score and the best segmentation is the one with the highest
sum.  An Aho-Corasick automaton reports, for each end position, all pieces that
end there, longest first; that order is also the tokenizer's rule for ties
(the piece that starts earliest wins).

No piece holds a word mark after another character, so a text falls apart into
words whose segmentations do not depend on each other; each worker keeps the
results of words it has seen.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import sentencepiece

MARK = "▁"
STEPS = 64  # scores are whole multiples of 1/64, so sums are exact and ties are real ties
UNKNOWN_PENALTY = 10 * STEPS
NEVER = -(1 << 62)
REMEMBERED_WORDS = 100_000


@dataclass(frozen=True)
class Pieces:
    """The pieces of one model file; ``scores[i]`` belongs to piece id ``i`` in steps of 1/64.

    ``model`` is the file's content, so workers need no access to the path.
    """

    model: bytes

    @classmethod
    def load(cls, path: str | Path) -> Pieces:
        """Read a SentencePiece model file."""
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return shared_pieces, (self.model,)

    @cached_property
    def processor(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def scores(self) -> dict[str, tuple[int, int]]:
        """Piece -> (id, score).

        The file lists pieces by falling frequency and stores ranks, not
        probabilities; Zipf's law turns rank r into the log probability -ln(r),
        up to a constant.
        """
        p = self.processor
        ordinary = [
            i for i in range(p.get_piece_size()) if not (p.is_byte(i) or p.is_control(i) or p.is_unknown(i) or p.is_unused(i))
        ]
        return {p.id_to_piece(i): (i, -round(math.log(rank) * STEPS)) for rank, i in enumerate(ordinary, start=2)}

    @cached_property
    def unknown_score(self) -> int:
        return min(score for _, score in self.scores.values()) - UNKNOWN_PENALTY

    @cached_property
    def byte_ids(self) -> list[int]:
        return [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]

    @cached_property
    def spelled(self) -> np.ndarray:
        """The bytes of each piece id."""
        spelled = np.array([self.processor.id_to_piece(i).encode() for i in range(self.processor.get_piece_size())], dtype=object)
        for byte, i in enumerate(self.byte_ids):
            spelled[i] = bytes([byte])
        return spelled

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece, (i, score) in self.scores.items():
            automaton.add_word(piece, (len(piece), score, i))
        automaton.make_automaton()
        return automaton

    @cached_property
    def characters(self) -> frozenset[str]:
        """Characters that are pieces themselves."""
        return frozenset(piece for piece in self.scores if len(piece) == 1)

    @cached_property
    def word_pattern(self) -> re.Pattern:
        """Marks with what follows them up to the next mark; a line feed stands alone if no piece holds one."""
        if any("\n" in piece for piece in self.scores):
            return re.compile(f"{MARK}+[^{MARK}]*|[^{MARK}]+")
        return re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")

    @cached_property
    def counts(self) -> Remembered:
        """Word -> number of pieces."""
        return Remembered(self.count_word)

    @cached_property
    def codes(self) -> Remembered:
        """Word -> packed piece ids."""
        return Remembered(self.encode_word)

    def words(self, text: str) -> list[str]:
        """The text in the tokenizer's normal form, cut where no piece can reach across."""
        return self.word_pattern.findall(self.processor.normalize(text)) if text else []

    def last_pieces(self, word: str) -> list[tuple[int, int, int]]:
        """(length, score, id) of the last piece in the best segmentation up to each end position.

        The automaton follows the output links of each position from the
        longest piece to the shortest, so a later piece must be better to win.
        A character that is no piece can also stand alone, as unknown (id -1).
        """
        best, back = [0] + [NEVER] * len(word), [None] * len(word)
        found = self.automaton.iter(word)
        if not self.characters.issuperset(word):
            found = self.with_unknown(word, found)
        for end, piece in found:
            total = best[end + 1 - piece[0]] + piece[1]
            if total > best[end + 1]:
                best[end + 1] = total
                back[end] = piece
        return back

    def with_unknown(self, word: str, found: Iterable) -> Iterator[tuple[int, tuple[int, int, int]]]:
        """The pieces found, and after those of each position the unknown character that ends there."""
        done = 0
        for end, piece in found:
            for at in range(done, end):
                if word[at] not in self.characters:
                    yield at, (1, self.unknown_score, -1)
            done = max(done, end)
            yield end, piece
        for at in range(done, len(word)):
            if word[at] not in self.characters:
                yield at, (1, self.unknown_score, -1)

    def count_word(self, word: str) -> int:
        """Number of pieces of the best segmentation; an unknown character counts as its bytes."""
        counts = [0]
        for end, (length, _, i) in enumerate(self.last_pieces(word)):
            counts.append(counts[end + 1 - length] + (1 if i >= 0 else len(word[end].encode())))
        return counts[-1]

    def encode_word(self, word: str) -> bytes:
        """Ids of the best segmentation as 32-bit integers; an unknown character becomes its bytes."""
        back, found, end = self.last_pieces(word), [], len(word)
        while end:
            length, _, i = back[end - 1]
            if i >= 0:
                found.append(i)
            else:
                found.extend(self.byte_ids[b] for b in reversed(word[end - 1].encode()))
            end -= length
        found.reverse()
        return array("i", found).tobytes()


class Remembered(dict):
    """Results of a function by word.

    When it holds ``most`` words they become the older generation, from which
    the words that come again are taken back.
    """

    def __init__(self, function, most: int = REMEMBERED_WORDS):
        super().__init__()
        self.function, self.most, self.older = function, most, {}

    def __missing__(self, word):
        result = self.older.get(word)
        if result is None:
            result = self.function(word)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        if len(word) <= 64:
            self[word] = result
        return result


@lru_cache(maxsize=2)
def shared_pieces(model: bytes) -> Pieces:
    """One object for all tasks of a worker, so that its tables and remembered words serve them all."""
    return Pieces(model)
