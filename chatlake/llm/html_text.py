"""Main text of web pages: two passes of rules over the page's text blocks."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words; running text is full of them, menus and link lists are not.
STOP_WORDS = frozenset(
    """a about after all also an and are as at be been but by can could for from had has have he her his i if in into
    is it its more not of on one or our she so some that the their there they this to was we were what when which who
    will with would you your
    aber als am auch auf aus bei bin das dass dem den der des die du ein eine einem einen einer er es für hat ich ihr im
    in ist mit nach nicht noch nur oder sich sie sind so über um und uns von war was wie wir wird zu zum zur
    au aux avec ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour que
    qui sa se ses son sont sur un une vous
    al como con cuando de del el ella en era es esta este ha hay la las lo los más me mi muy no o para pero por que se
    ser si sin sobre su sus también un una y ya""".split()
)
# Elements whose whole content is never text of the article.
HIDDEN = frozenset("script style noscript template svg math canvas iframe object select textarea button nav footer aside dialog menu head title".split())
# Words in class, id or role that mark such content on other elements.
FURNITURE = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo
    cookie cookies disclaimer disqus dropdown footer hidden menu modal nav navbar navigation newsletter notice pagination
    popup promo promoted recommended related replies share sharing sidebar signup social sponsor sponsored subscribe
    toolbar widget""".split()
)
COMMENTS = frozenset("comment comments disqus replies".split())
# Next to these a word tells what the element has, not what it is: "has-sidebar", "no-comments".
QUALIFIERS = frozenset("allow allows closed disabled enabled has have no not off open show shows supports with without".split())
INLINE = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z|[^<]+|<",
    re.DOTALL | re.IGNORECASE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
SWITCHED_OFF = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.IGNORECASE)
ROLE = re.compile(r"""\brole\s*=\s*["']?(\w+)""", re.IGNORECASE)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """Text between two block-level tags."""

    text: str
    linked: int  # characters inside links
    heading: bool
    doubts: tuple[Doubt, ...]  # the doubtful elements around it


@dataclass(eq=False)
class Doubt:
    """An element that its tag or name calls furniture of the page."""

    certain: bool  # whether it is nothing but furniture by its name
    main: bool = False  # whether it holds the page's main element
    good: int = 0  # characters of its good blocks


def furniture(attributes: str) -> bool | None:
    """Whether class, id or role call the element furniture and nothing else; None if they do not call it that.

    "ad" and "comment-list" do, "sidebar-layout" may be the whole page, and "has-sidebar" is none.
    """
    found = None
    for m in ATTRIBUTE.finditer(attributes):
        for name in (m[2] or m[3] or m[4] or "").split():
            parts = {part.lower() for part in NAME_PART.findall(name)}
            if parts & FURNITURE and not parts & QUALIFIERS:
                found = bool(found or parts <= FURNITURE or parts & COMMENTS)
    return found


def blocks(page: str) -> Iterator[Block]:
    """The page's visible text blocks in order; character references decoded, white space within a block made one space."""
    open_tags: list[tuple[str, bool, Doubt | None]] = []
    hidden = links = linked = 0
    text: list[str] = []

    def finish() -> Iterator[Block]:
        nonlocal linked
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined and not hidden:
                heading = any(len(name) == 2 and name[0] == "h" and name[1].isdigit() for name, _, _ in open_tags)
                yield Block(joined, linked, heading, tuple(doubt for _, _, doubt in open_tags if doubt))
            text.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        name = token[3]
        if name is None:
            part = token[0]
            if part[0] != "<" or part == "<":
                text.append(part)
                if links:
                    linked += len(part.strip())
            continue
        name, attributes = name.lower(), token[4]
        marked = bool(attributes) and not attributes.isspace() and not token[2]
        off = marked and bool(SWITCHED_OFF.search(attributes))
        certain = furniture(attributes) if marked else None
        if name in INLINE:
            if name == "a":
                links = 0 if token[2] else 1
            elif name == "br":
                text.append(" ")
            if not (off or certain is not None or (token[2] and any(tag == name for tag, _, _ in open_tags))):
                continue
        yield from finish()
        if token[2]:
            if any(tag == name for tag, _, _ in open_tags):
                while open_tags:
                    tag, was_off, _ = open_tags.pop()
                    hidden -= was_off
                    if tag == name:
                        break
            continue
        if open_tags and open_tags[-1][0] in CLOSED_BY_NEXT.get(name, ()):
            hidden -= open_tags.pop()[1]
        if name in VOID or attributes.endswith("/"):
            continue
        inside_article = any(tag in ("article", "main") for tag, _, _ in open_tags)
        off = off or name in HIDDEN or (name == "header" and not inside_article)
        if name == "main" or "main" in ROLE.findall(attributes):
            for _, _, around in open_tags:
                if around:
                    around.main = True
        if name == "form":
            certain = bool(certain)
        doubted = certain is not None and name not in ("html", "body", "main")
        open_tags.append((name, off, Doubt(certain) if doubted else None))
        hidden += off
    yield from finish()


GOOD, SHORT, BAD, LINKED = 1, 0, -1, 2


def first_pass(block: Block, *, short: int, most_linked: float, least_stop_words: float) -> int:
    """Judge a block alone: text, links, text full of links, or too short or mixed to tell."""
    words = block.text.lower().split()
    stop_words = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words)
    running = len(block.text) >= short and stop_words >= least_stop_words * len(words)
    if block.linked > most_linked * len(block.text):
        return LINKED if running else BAD
    return GOOD if running else SHORT


def without_furniture(found: list[Block], labels: list[int]) -> list[bool]:
    """Which blocks stay: those whose doubtful elements all hold the page's main element or most of its good text.

    Adverts and comments are not the article even if they are longer.
    """
    total = 0
    sought = GOOD if GOOD in labels else SHORT
    for block, label in zip(found, labels):
        if label == sought:
            total += 0 if any(d.certain and not d.main for d in block.doubts) else len(block.text)
            for doubt in block.doubts:
                doubt.good += len(block.text)
    return [all(d.main or (not d.certain and 2 * d.good > total) for d in block.doubts) for block in found]


def main_text(page: str, *, short: int = 70, most_linked: float = 0.4, least_stop_words: float = 0.1) -> str:
    """The page's article: blocks judged good, joined by line feeds.

    First pass: blocks of links are bad; long blocks with enough stop words are
    good.  Elements that are called furniture go, unless they hold the article.
    Second pass: every other block takes the label of its nearest decided
    neighbour, of the following one where both are as near, so short lines,
    headings and cut-off ends stay with the text around them; running text full of
    links stays between good blocks.  Blocks that went are no neighbours; if no
    block is decided, the undecided ones are the text.
    """
    found = list(blocks(page))
    labels = [first_pass(b, short=short, most_linked=most_linked, least_stop_words=least_stop_words) for b in found]
    stays = without_furniture(found, labels)
    found, labels = [b for b, s in zip(found, stays) if s], [label for label, s in zip(labels, stays) if s]
    if GOOD not in labels:
        return "\n".join(b.text for b, label in zip(found, labels) if label == SHORT)
    n = len(found)
    before, after = [(n, BAD)] * n, [(n, BAD)] * n
    for order, near in ((range(n), before), (range(n - 1, -1, -1), after)):
        distance, label = n, BAD
        for i in order:
            distance, label = (0, labels[i]) if labels[i] in (GOOD, BAD) else (distance + 1, label)
            near[i] = (distance, label)
    kept = []
    for i, block in enumerate(found):
        label = labels[i]
        if label == SHORT:
            label = (after[i] if after[i][0] <= before[i][0] else before[i])[1]
        elif label == LINKED and GOOD in labels[:i] and GOOD in labels[i:]:
            label = GOOD
        if label == GOOD:
            kept.append(block.text)
    return "\n".join(kept)


def extract_text(pages: DataFrame, *, html_column: str = "html", text_column: str = "text") -> DataFrame:
    """All columns but the HTML, plus ``text_column`` and ``n_chars`` (code points) from the whole page.

    A null or empty page has an empty text.  Existing columns of these names
    are replaced; repeated rows stay repeated.
    """
    rest = [c for c in pages.columns if c not in (html_column, text_column, "n_chars")]
    kept = pages.select(*rest, F.col(html_column).cast("string").alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(v.as_py() or "") for v in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*rest, text_column, "n_chars"],
            )

    return kept.mapInArrow(run, pages.select(*rest).schema.add(text_column, "string").add("n_chars", "long"))
