"""Phone masking: only a short digit hint ever leaves the account block."""

from __future__ import annotations

from pyspark.sql import Column

from chatlake.functions.text import last_digits


def phone_last4(phone: Column) -> Column:
    """At most the last four digit characters of a phone, as written; null when it has none."""
    return last_digits(phone, 4)
