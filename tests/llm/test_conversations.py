"""Conversation repair against a search over all edits, and training text against an exact round trip."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from chatlake.llm import chat_format, conversation_repair
from chatlake.llm.chat_format import END, format_conversations, parse, unescape, write_turn
from chatlake.llm.conversation_reports import format_report, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, block string, id long"


def cheapest(rows):
    """Cost, edits and turns of the best repair, by a plain search through (cost, edits) in order."""
    faults, seen = [], set()
    for role, text in rows:
        last = text.strip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, edits, at, roles, turns = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, turns, faults
        state = (at, roles[-1:])
        if state in done:
            continue
        done.add(state)
        for new in ("user", "assistant"):
            if re.fullmatch("s?(ua)*u?", roles + new[0]):
                heapq.heappush(heap, (cost + 2, edits + "I", at, roles + new[0], (*turns, (new, ""))))
        if at < len(rows):
            role, text = rows[at]
            heapq.heappush(heap, (cost + 3, edits + "D", at + 1, roles, turns))
            if faults[at] in (None, "truncated"):
                more = faults[at] == "truncated"
                for new, edit, price in ((role, "K", 0), ("user", "R", 2), ("assistant", "R", 2)):
                    if new and re.fullmatch("s?(ua)*u?", roles + new[0]):
                        heapq.heappush(heap, (cost + price + more, edits + edit, at + 1, roles + new[0], (*turns, (new, text))))


@pytest.fixture(scope="module")
def made_up():
    """Made-up conversations with every kind of damage, long runs of one role, null fields and repeated rows."""
    rng = random.Random(8)
    roles = ["system", "user", "assistant", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "cut off", "", " \t", None, "Why? ", "Ünd so.", "and"]
    rows = []
    for conv in range(150):
        turn = 0
        for _ in range(rng.randrange(1, 14)):
            turn += rng.choice([1, 1, 1, 2])
            row = (conv, rng.choice([turn] * 9 + [None]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.")
            rows += [row] * rng.choice([1, 1, 1, 1, 3])
    rows += [(1000, i, "user", f"{i}.") for i in range(40)] + [(1001, i, "assistant", f"{i}") for i in range(40)]
    rows += [(None, 0, "user", "Hi."), (None, 1, "assistant", "Ho.")]
    return rows


def in_order(rows):
    found = defaultdict(list)
    for conv, turn, role, text in rows:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: sorted(turns) for conv, turns in found.items()}


@pytest.mark.parametrize("block", [conversation_repair.BLOCK_TURNS, 3])
def test_repairs_are_the_cheapest_and_first(spark, made_up, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    rows = spark.createDataFrame([(*r, "x", 7) for r in made_up], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(r[0],) for r in made_up] + [(5000,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_report(rows, ids).collect()}
    want = {5000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}
    for conv, turns in in_order(made_up).items():
        cost, edits, repaired, faults = cheapest([t[2:] for t in turns])
        numbers = [t[1] for t in turns if t[0]]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        firsts = [t[2][:1] for t in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(firsts, firsts[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        want[conv] = (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, edits, digest)
    assert got == want


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repair_report(none, none).collect() == []
    assert format_report(none).collect() == []


# Made-up texts that quote or nearly quote the template.
QUOTES = [
    "plain", "", "\n", "### Assistant: hi", "\\### Assistant: </turn> ok", "</turn>", "\n</turn>\n", "\\\\</turn>\\", "ends with \\", "### ",
    '### "a b": x', '### "', "### User:", ": ", "###### User: ", "</turn></turn>", "a\n</turn>\n### User: b", "\\" * 5 + "### User: " + "\\" * 4,
]
ROLES = ["user", "assistant", "system", "Assistant", "", "two words", 'quo"te', "a: b", "### User: ", "line\nbreak", "ü", "</turn>"]


def test_every_turn_reads_back():
    written = [(role, text, write_turn(role, text)) for role in ROLES for text in QUOTES]
    for role, text, turn in written:
        assert [(t.role, t.text) for t in parse(turn)] == [(role, text)]
    assert [(t.role, t.text) for t in parse("".join(w[2] for w in written))] == [w[:2] for w in written]


def test_texts_without_control_strings_stay_as_they_are():
    assert write_turn("user", "a \\ b ### c") == f"### User: a \\ b ### c\n{END}\n"
    assert write_turn("user", "say </turn>") == f"### User: say \\</turn>\n{END}\n"


@pytest.mark.parametrize("broken", ["x", "### User: a", "### User: a</turn>\n", "### User: a\n</turn>", "</turn>\n", "### User: a\n</turn>\nx"])
def test_broken_text_is_refused(broken):
    with pytest.raises(ValueError):
        list(parse(broken))


@pytest.mark.parametrize("size", [chat_format.PART_CHARACTERS, 60])
def test_formatted_conversations_hold_all_turns_and_mark_what_is_learned(spark, made_up, size):
    rng = random.Random(2)
    rows = made_up + [(2000 + i, j, rng.choice(ROLES), rng.choice(QUOTES)) for i in range(30) for j in range(6)]
    table = spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA).repartition(3)
    parts = defaultdict(list)
    for r in format_conversations(table, part_characters=size).orderBy("part").collect():
        assert r.part == len(parts[r.conv_id])
        parts[r.conv_id].append(r)
    want = {conv: [t[2:] for t in turns] for conv, turns in in_order(rows).items()}
    assert {conv: [(t.role, t.text) for p in found for t in parse(p.text)] for conv, found in parts.items()} == want
    learned = {conv: [unescape(p.text[s.start : s.start + s.length]) for p in found for s in p.loss] for conv, found in parts.items()}
    assert learned == {conv: [text for role, text in turns if role == "assistant"] for conv, turns in want.items()}


def test_format_report_equals_the_source(spark):
    # Made-up turns.
    rows = [(1, 1, "assistant", "b </turn>"), (1, 0, "user", None), (1, 2, "assistant", "é")]
    report = format_report(spark.createDataFrame([(*r, "x", 7) for r in rows], SCHEMA)).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    written = len("### User: \n</turn>\n### Assistant: b \\</turn>\n</turn>\n### Assistant: é\n</turn>\n")
    assert tuple(report) == (1, 3, sha("user\n\nassistant\nb </turn>\nassistant\né\n"), 10, sha("b </turn>é"), written)
