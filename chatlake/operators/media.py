"""Media metadata of the rich feed, and planning of stored media files.

Photos report their widest rendition; documents fold their attribute list into
one of seven kinds.  Other media (web pages, polls, places, contacts) carry no
file and yield no media block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import nonempty
from chatlake.operators.ordering import RICH_KEY, number_in_order

PHOTO_TAG = "MessageMediaPhoto"
DOCUMENT_TAG = "MessageMediaDocument"

ATTR_FILENAME = "DocumentAttributeFilename"
ATTR_VIDEO = "DocumentAttributeVideo"
ATTR_AUDIO = "DocumentAttributeAudio"
ATTR_STICKER = "DocumentAttributeSticker"
ATTR_ANIMATED = "DocumentAttributeAnimated"
ATTR_IMAGE_SIZE = "DocumentAttributeImageSize"

# File extension by MIME type for stored attachments; anything else is "bin".
MIME_EXTENSIONS = {
    "image/jpeg": "jpg",
    "image/png": "png",
    "image/webp": "webp",
    "image/gif": "gif",
    "video/mp4": "mp4",
    "audio/ogg": "ogg",
    "audio/mpeg": "mp3",
    "application/pdf": "pdf",
}


def _photo() -> Column:
    sizes = F.filter(
        F.coalesce(F.col("media.photo.sizes"), F.array()), lambda s: s.getField("w").isNotNull()
    )
    widest = F.array_max(F.transform(sizes, lambda s: s.getField("w")))
    best = F.try_element_at(F.filter(sizes, lambda s: s.getField("w") == widest), F.lit(1))
    size = F.coalesce(
        best.getField("size"), F.try_element_at(best.getField("sizes"), F.lit(-1)), F.lit(0)
    ).cast("bigint")
    return F.struct(
        F.lit("photo").alias("kind"),
        F.lit("image/jpeg").alias("mime"),
        size.alias("size"),
        best.getField("w").cast("bigint").alias("width"),
        best.getField("h").cast("bigint").alias("height"),
        F.lit(None).cast("double").alias("duration"),
        F.lit(None).cast("string").alias("filename"),
    )


def _last_attr(attrs: Column, *tags: str) -> Column:
    return F.try_element_at(F.filter(attrs, lambda a: a.getField("tag").isin(*tags)), F.lit(-1))


def _has_attr(attrs: Column, tag: str) -> Column:
    return F.exists(attrs, lambda a: a.getField("tag") == tag)


def _document() -> Column:
    doc = F.col("media.document")
    attrs = F.coalesce(doc.getField("attributes"), F.array())
    dims = _last_attr(attrs, ATTR_VIDEO, ATTR_IMAGE_SIZE)
    timed = _last_attr(attrs, ATTR_VIDEO, ATTR_AUDIO)
    video = _last_attr(attrs, ATTR_VIDEO)
    audio = _last_attr(attrs, ATTR_AUDIO)
    named = _last_attr(attrs, ATTR_FILENAME)
    is_round = F.coalesce(video.getField("round_message"), F.lit(False))
    is_voice = F.coalesce(audio.getField("voice"), F.lit(False))
    kind = (
        F.when(_has_attr(attrs, ATTR_STICKER), F.lit("sticker"))
        .when(_has_attr(attrs, ATTR_ANIMATED), F.lit("animation"))
        .when(_has_attr(attrs, ATTR_VIDEO), F.when(is_round, F.lit("video_note")).otherwise(F.lit("video")))
        .when(_has_attr(attrs, ATTR_AUDIO), F.when(is_voice, F.lit("voice")).otherwise(F.lit("audio")))
        .otherwise(F.lit("document"))
    )
    return F.struct(
        kind.alias("kind"),
        F.coalesce(nonempty(doc.getField("mime_type")), F.lit("application/octet-stream")).alias("mime"),
        F.coalesce(doc.getField("size"), F.lit(0)).cast("bigint").alias("size"),
        dims.getField("w").cast("bigint").alias("width"),
        dims.getField("h").cast("bigint").alias("height"),
        timed.getField("duration").cast("double").alias("duration"),
        named.getField("file_name").alias("filename"),
    )


def media_block() -> Column:
    """``{kind, mime, size, width, height, duration, filename}`` for photos and documents, else null."""
    tag = F.col("media.tag")
    return F.when(tag == PHOTO_TAG, _photo()).when(tag == DOCUMENT_TAG, _document())


def media_problem(block: Column) -> Column:
    """Negative size or dimension make the media block break the message contract."""
    return (block.getField("size") < 0) | (block.getField("width") < 0) | (block.getField("height") < 0)


MEDIA_COLUMNS = ["kind", "mime", "size", "width", "height", "duration", "filename"]


def media_metadata(rich: DataFrame, *carried: str) -> DataFrame:
    """The media block of every distinct message that carries a stored file.

    ``carried`` names further columns of the message to keep beside it.
    """
    kept = [*RICH_KEY, *carried]
    rows = (
        rich.select(*kept, "media")
        .filter(F.col("media.tag").isin(PHOTO_TAG, DOCUMENT_TAG))
        .dropDuplicates(RICH_KEY)
    )
    return rows.select(*kept, media_block().alias("m")).select(*kept, *[f"m.{c}" for c in MEDIA_COLUMNS])


def photo_metadata(rich: DataFrame) -> DataFrame:
    """The widest rendition of each photo."""
    return media_metadata(rich.filter(F.col("media.tag") == PHOTO_TAG)).select(
        *RICH_KEY, "kind", "mime", "size", "width", "height"
    )


def classify_documents(rich: DataFrame) -> DataFrame:
    """Kind, MIME, size, dimensions, duration and file name of each document."""
    return media_metadata(rich.filter(F.col("media.tag") == DOCUMENT_TAG))


def extension(kind: Column, mime: Column) -> Column:
    """File extension: 'jpg' for photos, else by MIME type, else 'bin'."""
    by_mime = F.element_at(
        F.create_map(*[x for k, v in MIME_EXTENSIONS.items() for x in (F.lit(k), F.lit(v))]), mime
    )
    return F.when(kind == "photo", F.lit("jpg")).otherwise(F.coalesce(by_mime, F.lit("bin")))


def plan_media_paths(rich: DataFrame, metadata_only: bool = False) -> DataFrame:
    """Archive path ``media/<chat_id>/<id>[_<n>].<ext>`` of every stored attachment.

    When several attachments of one account share chat and message id, the first
    in ``(source_file, msg_pos)`` order keeps the plain path and the n-th later
    one gets ``_<n>``.  Numbering is skew-safe (see ``number_in_order``).
    """
    meta = media_metadata(rich, "account_id", "id")
    numbered = number_in_order(
        meta.withColumn("copies", F.lit(1)), ["account_id", "chat_id", "id"], ["source_file", "msg_pos"], out="n"
    )
    ext = extension(F.col("kind"), F.col("mime"))
    suffix = F.when(F.col("n") > 0, F.concat(F.lit("_"), F.col("n").cast("string"))).otherwise(F.lit(""))
    path = F.concat(
        F.lit("media/"), F.col("chat_id").cast("string"), F.lit("/"), F.col("id").cast("string"), suffix, F.lit("."), ext
    )
    return numbered.select(
        "account_id",
        "source_file",
        "chat_id",
        "msg_pos",
        "id",
        (F.lit(None).cast("string") if metadata_only else path).alias("path"),
        "kind",
        "size",
    )


def stub_oversize_media(plans: DataFrame, max_bytes: int | None) -> DataFrame:
    """Media over ``max_bytes`` keeps its metadata but no file: path null, skipped true."""
    skipped = F.lit(False) if max_bytes is None else F.coalesce(F.col("size") > F.lit(int(max_bytes)), F.lit(False))
    return plans.withColumn("skipped", skipped).withColumn(
        "path", F.when(F.col("skipped"), F.lit(None).cast("string")).otherwise(F.col("path"))
    )


def _with_storage(plans: DataFrame, media_files: DataFrame) -> DataFrame:
    """Add ``present`` (a stored file of the account has exactly this path and size) and
    ``stored_length`` (length of the latest stored file at the path).

    Both sides are reduced by aggregation before the joins, so a path listed
    many times costs one row.
    """
    exact = (
        media_files.select("account_id", "path", F.col("length").alias("size"))
        .distinct()
        .withColumn("present", F.lit(True))
    )
    latest = media_files.groupBy("account_id", "path").agg(
        F.max_by("length", F.struct("modified", "length")).alias("stored_length")
    )
    return (
        plans.join(exact, ["account_id", "path", "size"], "left")
        .join(latest, ["account_id", "path"], "left")
        .withColumn("present", F.coalesce(F.col("present"), F.lit(False)))
    )


def missing_media(plans: DataFrame, media_files: DataFrame) -> DataFrame:
    """Planned attachments not already stored at their exact path with the expected size."""
    wanted = plans.filter(F.col("path").isNotNull())
    return (
        _with_storage(wanted, media_files)
        .filter(~F.col("present"))
        .select("account_id", "chat_id", "id", "path", "size", "stored_length")
    )


def media_sync_plan(
    plans: DataFrame, media_files: DataFrame, max_media_bytes: int | None = None
) -> DataFrame:
    """Path, stub flag and download need of every attachment."""
    stubbed = stub_oversize_media(plans, max_media_bytes)
    return _with_storage(stubbed, media_files).select(
        "account_id",
        "chat_id",
        "id",
        "kind",
        "size",
        "path",
        "skipped",
        (F.col("path").isNotNull() & ~F.col("present")).alias("needed"),
    )


def compare_stored(plans: DataFrame, files: DataFrame) -> DataFrame:
    """Every planned or stored file of an account, and whether it is 'stored', of 'wrong_size', 'missing' or an 'orphan'.

    ``files`` has one row per ``account_id, path`` with its ``length``.
    """
    planned = plans.filter(F.col("path").isNotNull()).select("account_id", "path", "size")
    found = files.select("account_id", "path", F.col("length").alias("stored_length"))
    status = (
        F.when(F.col("size").isNull(), "orphan")
        .when(F.col("stored_length").isNull(), "missing")
        .when(F.col("size") == F.col("stored_length"), "stored")
        .otherwise("wrong_size")
    )
    return planned.join(found, ["account_id", "path"], "full").withColumn("status", status)
