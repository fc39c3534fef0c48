"""Byte-stable JSON rendering with built-in Spark expressions.

The archive format is canonical JSON: keys sorted by code point at every depth,
``,`` and ``:`` without spaces, non-ASCII written raw, and only quote, backslash
and control characters escaped (``\\n \\r \\t \\b \\f`` short forms, otherwise
``\\u00xx`` in lower case).  Some fields are written as ``null`` when missing,
others are left out.

``to_json`` does most of this when the struct is declared with its fields in
sorted order.  Three gaps are closed here:

* ``to_json`` drops every null field.  A field that must appear as ``null`` is
  wrapped with :func:`explicit_null`, a ``VARIANT`` null that survives.
* ``to_json`` writes ``\\u001B``; the canonical form is ``\\u001b``.
* ``to_json`` writes doubles as Java does (``1.0E7``); the canonical form is the
  shortest round-trip text in Python's notation (``10000000.0``, ``1e+16``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_OPTIONS = {"ignoreNullFields": "true"}


def explicit_null(col: Column) -> Column:
    """A value that ``to_json`` writes as ``null`` when missing instead of dropping it."""
    return F.coalesce(col.cast("variant"), F.parse_json(F.lit("null")))


def _lower_hex_escapes(line: Column) -> Column:
    fixed = line
    for letter in "ABCDEF":
        fixed = F.regexp_replace(
            fixed, r"(?<!\\)((?:\\\\)*+\\u00[01])" + letter, "$1" + letter.lower()
        )
    return F.when(line.contains("\\u00"), fixed).otherwise(line)


def python_float_text(value: Column) -> Column:
    """The text Python's ``repr`` gives a float, from Spark's shortest digits.

    Spark writes ``d.dddE±x`` outside [0.001, 10^7); Python uses positional
    notation from 10^-4 up to 10^16 and ``de±xx`` beyond.
    """
    java = value.cast("string")
    mantissa = F.split(java, "E").getItem(0)
    exp = F.split(java, "E").getItem(1).cast("int")
    neg = mantissa.startswith("-")
    unsigned = F.regexp_replace(mantissa, "^-", "")
    digits = F.regexp_replace(F.regexp_replace(unsigned, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    int_len = exp + 1
    padded = F.rpad(digits, F.greatest(int_len, F.length(digits)), "0")
    int_part = F.substring(padded, F.lit(1), int_len)
    frac_part = F.regexp_replace(
        F.substring(padded, int_len + 1, F.greatest(F.length(padded) - int_len, F.lit(0))),
        "0+$",
        "",
    )
    positive_fixed = F.concat(
        int_part, F.lit("."), F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    )
    negative_fixed = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    sci_mantissa = F.when(
        F.length(digits) == 1, digits
    ).otherwise(F.concat(F.substring(digits, 1, 1), F.lit("."), F.substring(digits, 2, 400)))
    sci = F.concat(
        sci_mantissa,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    body = (
        F.when((exp >= 16) | (exp < -4), sci)
        .when(exp >= 0, positive_fixed)
        .otherwise(negative_fixed)
    )
    return F.when(~java.contains("E"), java).otherwise(
        F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body)
    )


def plain_json(struct_col: Column) -> Column:
    """The JSON of a struct whose fields are declared in sorted order, as ``to_json`` writes it."""
    return F.to_json(struct_col, _JSON_OPTIONS)


def canonical_json(struct_col: Column, double_field: str | None = None, double_col: Column | None = None) -> Column:
    """Render a struct whose fields are declared in sorted order as canonical JSON."""
    return canonical_text(plain_json(struct_col), double_field, double_col)


def canonical_text(json: Column, double_field: str | None = None, double_col: Column | None = None) -> Column:
    """Turn what ``plain_json`` gives into canonical JSON.

    ``json`` is used several times, so it had better be a column of its own.
    ``double_field`` names the one key path, written as its JSON prefix such as
    ``"media":{"duration":``, whose double value is re-rendered in Python's
    notation when Spark would use an exponent.
    """
    line = _lower_hex_escapes(json)
    if double_field is not None and double_col is not None:
        java = double_col.cast("string")
        prefix = double_field.replace("{", r"\{")
        line = F.when(
            double_col.isNotNull() & java.contains("E"),
            F.regexp_replace(
                line,
                F.lit(prefix + "[-0-9.Ee+]+"),
                F.concat(F.lit(double_field), python_float_text(double_col)),
            ),
        ).otherwise(line)
    return line
