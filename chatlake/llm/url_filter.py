"""Accept or refuse web pages by their URL: host and path rules first, a weighted vocabulary for the rest."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One of these words in a URL is enough to refuse the page.
STRICT_TERMS = (
    "adult", "casino", "escort", "gambling", "hentai", "milf", "nude", "porn", "porno", "sex", "viagra", "xxx",
)
# These are harmless alone; several different ones together mark advertising and spam.
SOFT_TERMS = (
    "ads", "bet", "bets", "bonus", "cheap", "click", "dating", "deal", "farm", "free", "jackpot", "loan", "pills",
    "poker", "prize", "promo", "slots", "spam", "track", "win",
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path with its leading slash, up to query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, both null if none does.

    A rule is ``host/path``: it fits the host and its subdomains where the
    page's path starts with the rule's path.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: (len(r[0]), r[0])):  # the last that fits wins
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def term_hits(strict: Iterable[str], soft: Iterable[str]):
    """A function for ``mapInArrow`` that adds ``n_strict`` and ``n_soft`` to (id, url) rows.

    One pass of an Aho-Corasick automaton finds the terms.  A hit counts only
    where no letter stands directly before or after it, so ``sex`` is not found
    in ``essex``; each term counts once per URL.
    """
    strict, soft = sorted(set(strict)), sorted(set(soft) - set(strict))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for term in (*strict, *soft):
            automaton.add_word(term.lower(), term)
        automaton.make_automaton()
        is_strict = set(strict)
        for batch in batches:
            n_strict, n_soft = [], []
            for url in batch.column(1).to_pylist():
                url = (url or "").lower()
                found = set()
                for end, term in automaton.iter(url) if len(automaton) else ():
                    start = end - len(term)
                    if not (start >= 0 and url[start].isalpha()) and not url[end + 1 : end + 2].isalpha():
                        found.add(term)
                hard = len(found & is_strict)
                n_strict.append(hard)
                n_soft.append(len(found) - hard)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_strict, pa.int32()), pa.array(n_soft, pa.int32())],
                names=["id", "url", "n_strict", "n_soft"],
            )

    return count


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_needed: int = 2,
) -> DataFrame:
    """Judge every page's URL: (id, host, path, rule, verdict, n_strict, n_soft), one row per input row.

    The longest fitting rule decides.  Where none fits, a page is blocked for
    one strict term or ``soft_needed`` different soft terms, else allowed.  A
    null URL, or one without ``://``, has an empty host and path; its text is
    still searched.  Repeated rows stay repeated; other columns are ignored.
    """
    kind = pages.schema[id_column].dataType.simpleString()
    urls = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"))
    counted = urls.mapInArrow(term_hits(strict, soft), f"id {kind}, url string, n_strict int, n_soft int")
    split = counted.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "n_strict", "n_soft")
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    refused = (F.col("n_strict") > 0) | (F.col("n_soft") >= soft_needed)
    return split.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, F.when(refused, "block").otherwise("allow")).alias("verdict"),
        "n_strict",
        "n_soft",
    )
