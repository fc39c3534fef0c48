"""Input order: consecutive numbering and running maxima along each chat.

A chat's messages keep their input order, ``(source_file, msg_pos)``.  A plain
window partitioned by chat would put a whole chat into one task, and one chat
may hold a large share of all rows.  These operators instead cut each chat
into blocks of ``block_size`` consecutive positions:

1. aggregate per block (map-side partial aggregation, so a hot chat costs one
   small row per task and block);
2. run the window over the block summaries, which are ``block_size`` times
   fewer than the rows;
3. join the block offsets back and finish with a window per block, which holds
   at most ``block_size`` distinct positions.

Rows that repeat a whole message share its position.  They are carried as one
row with a ``copies`` count and expanded at the end; a very large group of
copies is expanded in two steps with a redistribution in between, so it never
lands in one task either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 16
EXPAND_CHUNK = 1 << 20


def _block(pos_col: str, block_size: int):
    return F.floor(F.col(pos_col) / F.lit(block_size)).cast("long")


def number_in_order(
    rows: DataFrame,
    group: list[str],
    order: list[str],
    out: str = "seq",
    copies: str | None = "copies",
    block_size: int = BLOCK_SIZE,
    expand: bool = True,
) -> DataFrame:
    """Number rows 0, 1, ... within each ``group`` by ``order`` (the last order column is a position).

    ``rows`` holds one row per distinct ``group + order`` value; ``copies`` (default 1)
    says how many input rows it stands for.  With ``expand`` each row is repeated
    ``copies`` times with consecutive numbers; otherwise ``out`` is the first number
    of its run.
    """
    pos = order[-1]
    if copies is None or copies not in rows.columns:
        rows = rows.withColumn("__copies", F.lit(1).cast("long"))
    else:
        rows = rows.withColumn("__copies", F.col(copies).cast("long"))
    rows = rows.withColumn("__blk", _block(pos, block_size))
    block_key = group + order[:-1] + ["__blk"]
    sizes = rows.groupBy(*block_key).agg(F.sum("__copies").alias("__n"))
    chat_window = Window.partitionBy(*group).orderBy(*[F.col(c) for c in order[:-1] + ["__blk"]]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(*block_key, F.coalesce(F.sum("__n").over(chat_window), F.lit(0)).alias("__start"))
    in_block = Window.partitionBy(*block_key).orderBy(F.col(pos)).rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        rows.join(offsets, block_key, "inner")
        .withColumn("__first", F.col("__start") + F.coalesce(F.sum("__copies").over(in_block), F.lit(0)))
    )
    if not expand:
        return numbered.withColumn(out, F.col("__first")).drop("__blk", "__start", "__first", "__copies")
    return _expand(numbered, out).drop("__blk", "__start", "__first", "__copies")


def _expand(numbered: DataFrame, out: str) -> DataFrame:
    """Repeat each row ``__copies`` times with numbers ``__first, __first + 1, ...``.

    Each row is cut into runs of ``EXPAND_CHUNK`` copies first, so no array of
    numbers is longer than that.
    """
    last = F.col("__copies") - 1
    runs = F.sequence(F.lit(0).cast("long"), last, F.lit(EXPAND_CHUNK).cast("long"))
    numbers = F.sequence(F.col("__run"), F.least(F.col("__run") + (EXPAND_CHUNK - 1), last))
    return (
        numbered.withColumn("__run", F.explode(runs))
        .withColumn("__k", F.explode(numbers))
        .withColumn(out, F.col("__first") + F.col("__k"))
        .drop("__run", "__k")
    )


def running_totals(rows: DataFrame, group: list[str], order: list[str], totals: dict[str, str | None], block_size: int = BLOCK_SIZE) -> DataFrame:
    """Per row, the sums over the rows before it in its ``group``, by the same ``order`` as ``number_in_order``.

    ``totals`` maps each new column to the column it sums, or to None to count rows.
    All sums come from one pass over the blocks.
    """
    value = {out: F.lit(1).cast("long") if column is None else F.col(column).cast("long") for out, column in totals.items()}
    rows = rows.withColumn("__blk", _block(order[-1], block_size))
    block_key = group + order[:-1] + ["__blk"]
    sizes = rows.groupBy(*block_key).agg(*[F.sum(v).alias(f"__sum_{out}") for out, v in value.items()])
    blocks = Window.partitionBy(*group).orderBy(*order[:-1], "__blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*block_key, *[F.coalesce(F.sum(f"__sum_{out}").over(blocks), F.lit(0)).alias(f"__start_{out}") for out in totals])
    in_block = Window.partitionBy(*block_key).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1)
    summed = {out: F.col(f"__start_{out}") + F.coalesce(F.sum(v).over(in_block), F.lit(0)) for out, v in value.items()}
    return rows.join(offsets, block_key).withColumns(summed).drop("__blk", *[f"__start_{out}" for out in totals])


def running_max_before(
    rows: DataFrame,
    group: list[str],
    order: list[str],
    value: str,
    out: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """The greatest ``value`` among rows earlier in ``order`` within each ``group`` (null for the first)."""
    pos = order[-1]
    rows = rows.withColumn("__blk", _block(pos, block_size))
    block_key = group + order[:-1] + ["__blk"]
    maxima = rows.groupBy(*block_key).agg(F.max(value).alias("__bmax"))
    before_block = Window.partitionBy(*group).orderBy(*[F.col(c) for c in order[:-1] + ["__blk"]]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = maxima.select(*block_key, F.max("__bmax").over(before_block).alias("__prefix"))
    in_block = Window.partitionBy(*block_key).orderBy(F.col(pos)).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(prefix, block_key, "inner")
        .withColumn(out, F.greatest(F.col("__prefix"), F.max(value).over(in_block)))
        .drop("__blk", "__prefix")
    )


RICH_KEY = ["source_file", "chat_id", "msg_pos"]


def distinct_with_copies(rich: DataFrame, columns: list[str]) -> DataFrame:
    """Collapse whole-row repeats of rich messages into one row with a ``copies`` count."""
    extra = [c for c in columns if c not in RICH_KEY]
    return rich.groupBy(*RICH_KEY).agg(
        *[F.first(c).alias(c) for c in extra], F.count(F.lit(1)).alias("copies")
    )


def source_order(rich: DataFrame) -> DataFrame:
    """Number each chat's rows in input order (source_file as text, then msg_pos), repeats consecutive."""
    rows = distinct_with_copies(rich, ["account_id", "id", "date"])
    numbered = number_in_order(rows, ["account_id", "chat_id"], ["source_file", "msg_pos"], out="seq")
    return numbered.select("account_id", "chat_id", "seq", "source_file", "msg_pos", "id", "date")


def late_deliveries(rich: DataFrame) -> DataFrame:
    """Messages whose date is older than a message delivered before them in the same chat."""
    rows = (
        rich.select("account_id", "chat_id", "source_file", "msg_pos", "id", "date")
        .filter(F.col("date").isNotNull())
        .dropDuplicates(RICH_KEY)
    )
    with_max = running_max_before(
        rows, ["account_id", "chat_id"], ["source_file", "msg_pos"], "date", "__before"
    )
    return with_max.filter(F.col("date") < F.col("__before")).select(
        "account_id",
        "chat_id",
        "source_file",
        "msg_pos",
        "id",
        "date",
        (F.col("__before") - F.col("date")).alias("lag_seconds"),
    )
