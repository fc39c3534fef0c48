"""String expressions shared by the operators.

Everything here returns a Spark ``Column`` built from built-in functions, so it
runs inside the JVM and stays in whole-stage code generation.  Character
classes that must match Python's notion of white space or digits are generated
once from ``unicodedata`` rules instead of being written out by hand.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ranges_class(predicate) -> str:
    """A Java regex character class of every code point for which ``predicate`` holds."""
    parts = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if predicate(chr(cp)):
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                parts.append((start, prev))
                start = prev = cp
    if start is not None:
        parts.append((start, prev))
    body = "".join(
        f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in parts
    )
    return "[" + body + "]"


@lru_cache(maxsize=None)
def white_space() -> str:
    """Characters that Python's ``str.strip()`` removes (``str.isspace``)."""
    return "".join(c for c in map(chr, range(sys.maxunicode + 1)) if c.isspace())


@lru_cache(maxsize=None)
def digit_class() -> str:
    """Characters that Python's ``str.isdigit`` accepts (decimal and other digits)."""
    return _ranges_class(str.isdigit)


@lru_cache(maxsize=None)
def _decimal_digit_map() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value, for ``translate``."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF or cp < 0x80:
            continue
        ch = chr(cp)
        value = unicodedata.decimal(ch, None)
        if value is not None:
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


def py_strip(col: Column) -> Column:
    """Remove leading and trailing white space as Python's ``str.strip()`` does."""
    return F.trim(col, F.lit(white_space()))


def nonempty(col: Column) -> Column:
    """The string, or null when it is null or empty."""
    return F.nullif(col, F.lit(""))


def parse_int_text(col: Column) -> Column:
    """Read text as a base-10 integer the way Python's ``int(str)`` does.

    Surrounding white space and one leading sign are allowed and digits may come
    from any script.  Anything else, or a value beyond 64 bits, gives null.
    """
    src, dst = _decimal_digit_map()
    cleaned = F.translate(py_strip(col), src, dst)
    return F.when(cleaned.rlike(r"^[+-]?[0-9]+$"), cleaned.try_cast("bigint"))


def last_digits(col: Column, n: int = 4) -> Column:
    """The last ``n`` characters that Unicode classes as digits, in order; null when none."""
    cls = digit_class()
    negated = "[^" + cls[1:]
    kept = F.regexp_replace(col, negated, "")
    return F.nullif(F.right(kept, F.lit(n)), F.lit(""))


def utf16_units(text: Column) -> Column:
    """Length of the text in UTF-16 code units."""
    return F.octet_length(F.encode(text, "UTF-16LE")) / 2


def _has_pairs(text: Column) -> Column:
    """Whether the text has characters that take two UTF-16 units; without them, units and characters are the same."""
    return text.rlike(r"[\x{10000}-\x{10FFFF}]")


def utf16_span_problem(text: Column, offset: Column, length: Column) -> Column:
    """Why a UTF-16 span cannot be sliced: 'negative', 'surrogate', or null when it can.

    A span past the end is clipped, as a Python slice of the encoded bytes would be.
    A span whose first unit is a low surrogate, or whose last unit is a high
    surrogate, would split a character.
    """
    enc = F.encode(text, "UTF-16LE")
    units = (F.octet_length(enc) / 2).cast("long")
    start, size = _in_reach(offset), _in_reach(length)
    end = F.least(start + size, units)
    first_hex = F.hex(F.substring(enc, start * 2 + 1, 2))
    last_hex = F.hex(F.substring(enc, end * 2 - 1, 2))
    starts_inside = (start < units) & (end > start) & first_hex.rlike("^..D[C-F]$")
    ends_inside = (end > start) & last_hex.rlike("^..D[89AB]$")
    return (
        F.when(offset.isNull() | length.isNull(), F.lit("missing"))
        .when((offset < 0) | (length < 0), F.lit("negative"))
        .when(_has_pairs(text) & (starts_inside | ends_inside), F.lit("surrogate"))
    )


def _in_reach(units: Column) -> Column:
    """An offset or length cut to more than any text holds, so that sums stay within 32 bits."""
    return F.least(units, F.lit(1 << 29)).cast("int")


def utf16_slice(text: Column, offset: Column, length: Column) -> Column:
    """The substring covering ``length`` UTF-16 units from ``offset``, clipped at the end.

    Only call on spans that ``utf16_span_problem`` accepts; the guard keeps the
    decoder away from split surrogates.
    """
    start, size = _in_reach(offset), _in_reach(length)
    piece = F.decode(F.substring(F.encode(text, "UTF-16LE"), start * 2 + 1, size * 2), "UTF-16LE")
    found = F.when(_has_pairs(text), piece).otherwise(F.substring(text, start + 1, size))
    return F.when(utf16_span_problem(text, offset, length).isNull(), found)


def whole_json(text: Column) -> Column:
    """The one JSON value that the whole text is, or null.

    Spark's parser stops after the first value, so the text is parsed inside an
    array and inside an object: anything after the value, such as a second
    object, breaks one of them or gives it a second member.
    """
    array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    alone = (F.size(F.try_variant_get(array, "$", "array<variant>")) == 1) & (
        F.size(F.map_keys(F.try_variant_get(member, "$", "map<string,variant>"))) == 1
    )
    return F.when(alone, F.try_variant_get(array, "$[0]", "variant"))


def snake_case(col: Column) -> Column:
    """``CamelCase`` to ``camel_case``: '_' before every capital but a leading one, lower-cased."""
    return F.lower(F.regexp_replace(col, "(?<!^)(?=[A-Z])", "_"))
