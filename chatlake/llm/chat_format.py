r"""Write conversations as training text, and read the text back.

A turn is written as its role, its text and an end mark:

    ### Assistant: Hello.
    </turn>

A header or an end mark inside a text would be read as the template's own.
Every turn is therefore read back as soon as it is written.  If the parser does
not return exactly the turn that went in, its control strings are escaped by a
backslash, and the turn is read again.  A control string after backslashes is
text, of which the parser takes away one backslash.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

END = "</turn>"
#: A role in lower-case letters is written with a capital; any other one as a JSON string.
HEADER = r'### (?:[A-Z][a-z]*|"(?:[^"\\\n]|\\.)*"): '
CONTROL = re.compile(rf"(\\*)({HEADER}|{END})")
PLAIN_ROLE = re.compile(r"[a-z]+")
PART_CHARACTERS = 1 << 20


@dataclass
class Turn:
    """A turn read from training text, and where its text lies there, still escaped."""

    role: str
    text: str
    start: int
    end: int


def header(role: str) -> str:
    return f"### {role.capitalize() if PLAIN_ROLE.fullmatch(role) else json.dumps(role)}: "


def escape(text: str) -> str:
    """One more backslash before every control string."""
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """One backslash less before every control string."""
    return CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def parse(text: str) -> Iterator[Turn]:
    """The turns of a training text; an error if it breaks the template anywhere."""
    at = 0
    marks = (m for m in CONTROL.finditer(text) if not m[1])
    for head in marks:
        tail = next(marks, None)
        if head.start() != at or head[2] == END or tail is None or tail[2] != END or text[tail.start() - 1] != "\n" or text[tail.end() : tail.end() + 1] != "\n":
            raise ValueError(f"the text breaks the template after {at} characters")
        name = head[2][4:-2]
        start, end = head.end(), tail.start() - 1
        if start > end:
            raise ValueError(f"the text breaks the template after {at} characters")
        yield Turn(json.loads(name) if name[0] == '"' else name.lower(), unescape(text[start:end]), start, end)
        at = tail.end() + 1
    if at != len(text):
        raise ValueError(f"the text breaks the template after {at} characters")


def recovered(written: str, role: str, text: str) -> bool:
    """Whether a written turn reads back as this one turn."""
    try:
        return [(t.role, t.text) for t in parse(written)] == [(role, text)]
    except ValueError:
        return False


def write_turn(role: str, text: str) -> str:
    """The turn in the template, escaped where it would not read back as it was."""
    content = text
    while not recovered(written := f"{header(role)}{content}\n{END}\n", role, text):
        if content != text:
            raise ValueError("an escaped turn does not read back")
        content = escape(text)
    return written


@dataclass
class Part:
    """Training text of consecutive turns of one conversation."""

    conversation: object
    number: int = 0
    pieces: list[str] = field(default_factory=list)
    size: int = 0
    loss: list[dict[str, int]] = field(default_factory=list)


def format_conversations(
    conversations: DataFrame,
    *,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    learned_role: str = "assistant",
    part_characters: int = PART_CHARACTERS,
) -> DataFrame:
    """Training text of every conversation: ``id_column``, ``part``, ``text`` and ``loss``.

    ``loss`` lists the spans (start and length in code points of ``text``) that a
    model learns from: the texts of ``learned_role``, as they are escaped there.
    Turns follow each other by number, a missing number first; turns with the
    same number by role and text.  A null role or text is an empty one, and
    repeated rows are turns of their own.  A conversation longer than
    ``part_characters`` goes on in further parts, numbered from 0, each of whole
    turns, so that no row outgrows memory.  Other columns are left out.
    """
    rows = conversations.select(
        F.col(id_column),
        F.col(turn_column).alias("_turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("_role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("_text"),
    )
    dealt = rows.repartition(id_column).sortWithinPartitions(id_column, "_turn", "_role", "_text").select(id_column, "_role", "_text")
    added = StructType.fromDDL("part int, text string, loss array<struct<start: bigint, length: bigint>>")
    schema = StructType([*rows.select(id_column).schema, *added])
    arrow = to_arrow_schema(schema)

    def packed(part: Part) -> pa.RecordBatch:
        columns = zip([part.conversation, part.number, "".join(part.pieces), part.loss], arrow)
        return pa.RecordBatch.from_arrays([pa.array([value], f.type) for value, f in columns], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None
        for batch in batches:
            for conversation, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                written = write_turn(role, text)
                if part is None or part.conversation != conversation:
                    if part:
                        yield packed(part)
                    part = Part(conversation)
                elif part.size + len(written) > part_characters:
                    yield packed(part)
                    part = Part(conversation, part.number + 1)
                if role == learned_role:
                    start = len(header(role))
                    part.loss.append({"start": part.size + start, "length": len(written) - start - len(END) - 2})
                part.pieces.append(written)
                part.size += len(written)
        if part:
            yield packed(part)

    return dealt.mapInArrow(run, schema)
