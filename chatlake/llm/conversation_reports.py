"""Counts and digests of repaired and of formatted conversations, one row for each conversation."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.llm.chat_format import format_conversations, parse, unescape
from chatlake.llm.conversation_repair import DELETE, INSERT, REROLE, TRUNCATED, repair_conversations
from chatlake.llm.ordered import fold_in_order

COSTS = {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}


class RepairReport:
    """What the rows of one repaired conversation add up to."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.before = ""
        self.edits: list[str] = []
        self.digest, self.separator = hashlib.sha256(), b""

    def add(self, turn, role, copies, fault, edits, turns) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.numbers += 1
        if fault:
            self.faults[fault] += 1
        # A copy is a duplicate, unless it is blank; next to its original it is never in order.
        self.faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        self.illegal += copies - 1 + (self.before != "" and self.before + role[:1] not in ("su", "ua", "au"))
        self.before = role[:1] or " "
        self.edits.append(edits)
        kept = "K" in edits or "R" in edits
        self.cost += sum(COSTS[e] * edits.count(e) for e in COSTS) + TRUNCATED * (kept and fault == "truncated")
        for written in turns:
            self.digest.update(self.separator + f"{written['role']}:{written['text']}".encode())
            self.separator = b"\n"

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """For each id of ``ids``: missing turn numbers, faults, cost and edits of the repair, and a digest of the repaired turns.

    A conversation without rows has no faults and no edits.
    """
    found = fold_in_order(
        repair_conversations(conversations),
        "conv_id",
        ["block", "place"],
        ["turn", "role", "copies", "fault", "edits", "turns"],
        RepairReport,
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
    nothing = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
    empty = nothing | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    asked = ids.select("conv_id").distinct()
    return asked.join(found.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id").fillna(empty)


class FormatReport:
    """What the training text of one conversation says when it is read back."""

    def __init__(self) -> None:
        self.turns = self.learned = self.characters = 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text, loss) -> None:
        for turn in parse(text):
            self.turns += 1
            self.all.update(f"{turn.role}\n{turn.text}\n".encode())
        for span in loss:
            learned = unescape(text[span["start"] : span["start"] + span["length"]])
            self.learned += len(learned)
            self.loss.update(learned.encode())
        self.characters += len(text)

    def result(self) -> tuple:
        return self.turns, self.all.hexdigest(), self.learned, self.loss.hexdigest(), self.characters


def format_report(conversations: DataFrame) -> DataFrame:
    """Turns and learned text of every conversation, read back from its training text."""
    return fold_in_order(
        format_conversations(conversations),
        "conv_id",
        ["part"],
        ["text", "loss"],
        FormatReport,
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
