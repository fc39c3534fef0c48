"""Typing of raw dump messages.

Each ``dump_messages`` row holds one message as JSON text.  Staging parses it
once into a ``VARIANT`` and reads every field by its JSON type, so that a
string id such as ``"12"`` or a fraction such as ``12.9`` is read the way the
export contract allows while a string ``edit_date`` is flagged.  Problems are
kept as data in a ``violations`` column instead of failing the job.

Whole-row repeats share ``(source_file, chat_pos, msg_pos)``; staging collapses
them into one row with a ``copies`` count, so later counts can include repeats
without parsing a message twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.functions.text import parse_int_text, whole_json
from chatlake.operators.dumps import DUMP_MESSAGE_KEY


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind(sub: Column) -> Column:
    """JSON type of a variant value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(sub)


def _present(sub: Column) -> Column:
    """The key exists and is not JSON null."""
    return sub.isNotNull() & (_kind(sub) != "VOID")


def json_integer(sub: Column) -> Column:
    """An integer from a JSON integer, a number truncated toward zero, or integer text.

    Null for anything else and for values beyond 64 bits.
    """
    kind = _kind(sub)
    numeric = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return (
        F.when(numeric, F.try_variant_get(sub, "$", "bigint"))
        .when(kind == "STRING", parse_int_text(F.try_variant_get(sub, "$", "string")))
    )


def _strict_integer(sub: Column) -> Column:
    """Only a JSON integer that fits 64 bits."""
    return F.when(_kind(sub) == "BIGINT", F.try_variant_get(sub, "$", "bigint"))


def _is_zero_number(sub: Column) -> Column:
    kind = _kind(sub)
    numeric = (kind == "BIGINT") | kind.startswith("DECIMAL") | (kind == "DOUBLE")
    return numeric & (F.try_variant_get(sub, "$", "double") == 0)


def _is_false(sub: Column) -> Column:
    return (_kind(sub) == "BOOLEAN") & (F.try_variant_get(sub, "$", "boolean") == F.lit(False))


def _nonempty_string(sub: Column) -> Column:
    return F.when(_kind(sub) == "STRING", F.nullif(F.try_variant_get(sub, "$", "string"), F.lit("")))


def _unwrap_sender(sub: Column) -> tuple[Column, Column]:
    """The sender id of ``from_id`` and whether it overflowed 64 bits."""
    kind = _kind(sub)
    user = json_integer(_field(sub, "user_id"))
    channel = json_integer(_field(sub, "channel_id"))
    chat = json_integer(_field(sub, "chat_id"))
    wrapped = F.coalesce(F.nullif(user, F.lit(0)), F.nullif(channel, F.lit(0)), chat)
    value = F.when(kind.startswith("OBJECT"), wrapped).when(_present(sub), json_integer(sub))
    too_big = F.exists(
        F.array(sub, _field(sub, "user_id"), _field(sub, "channel_id"), _field(sub, "chat_id")),
        lambda x: F.coalesce(
            _kind(x).rlike(r"^DECIMAL\([0-9]+,0\)$")
            # Integers of more than 38 digits and those with an exponent are read as floating-point numbers.
            | ((_kind(x) == "DOUBLE") & (F.abs(F.try_variant_get(x, "$", "double")) >= float(1 << 63)))
            | ((_kind(x) == "STRING") & F.try_variant_get(x, "$", "string").rlike(r"^\s*[+-]?[0-9]{19,}\s*$") & json_integer(x).isNull()),
            F.lit(False),
        ),
    )
    return value, too_big


def stage(dump_messages: DataFrame) -> DataFrame:
    """Parse and type each distinct dump message; keep violations and the repeat count.

    A table this function already produced passes through unchanged, so a job
    can store the staged table once and hand it to every operator that reads
    dump messages instead of parsing the JSON again for each of them.
    """
    if "violations" in dump_messages.columns and "raw" not in dump_messages.columns:
        return dump_messages
    rows = dump_messages.groupBy(*DUMP_MESSAGE_KEY).agg(
        F.first("raw").alias("raw"), F.count(F.lit(1)).alias("copies")
    )
    v = whole_json(F.col("raw"))
    parsed = rows.select(*DUMP_MESSAGE_KEY, "copies", v.alias("v"))
    is_object = F.coalesce(_kind(F.col("v")).startswith("OBJECT"), F.lit(False))

    id_sub, date_sub = _field(F.col("v"), "id"), _field(F.col("v"), "date")
    reply_sub, edit_sub = _field(F.col("v"), "reply_to_message_id"), _field(F.col("v"), "edit_date")
    out_sub, text_sub = _field(F.col("v"), "out"), _field(F.col("v"), "text")
    msg_sub, from_sub = _field(F.col("v"), "message"), _field(F.col("v"), "from_id")

    msg_id, date, reply = json_integer(id_sub), json_integer(date_sub), json_integer(reply_sub)
    edit = _strict_integer(edit_sub)
    out_ok = ~_present(out_sub) | (_kind(out_sub) == "BOOLEAN")
    out = F.when(_kind(out_sub) == "BOOLEAN", F.try_variant_get(out_sub, "$", "boolean")).when(
        ~_present(out_sub), F.lit(False)
    )
    text_falsy = ~_present(text_sub) | _is_zero_number(text_sub) | _is_false(text_sub)
    text_ok = (_kind(text_sub) == "STRING") | text_falsy
    text = F.when(
        text_ok,
        F.coalesce(_nonempty_string(text_sub), _nonempty_string(msg_sub), F.lit("")),
    )
    sender, sender_too_big = _unwrap_sender(from_sub)

    checks = [
        ("not_an_object", ~is_object),
        ("id_unreadable", is_object & msg_id.isNull()),
        ("date_unreadable", is_object & date.isNull()),
        ("reply_unreadable", is_object & _present(reply_sub) & reply.isNull()),
        ("edit_date_not_integer", is_object & _present(edit_sub) & edit.isNull()),
        ("out_not_boolean", is_object & ~out_ok),
        ("text_not_string", is_object & ~text_ok),
        ("from_id_too_large", is_object & F.coalesce(sender_too_big, F.lit(False))),
    ]
    violations = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull()
    )
    return parsed.select(
        *DUMP_MESSAGE_KEY,
        "copies",
        is_object.alias("is_object"),
        F.when(is_object, msg_id).alias("id"),
        F.when(is_object, date).alias("date"),
        F.when(is_object, edit).alias("edit_date"),
        F.when(is_object, reply).alias("reply_to_message_id"),
        F.when(is_object, out).alias("out"),
        F.when(is_object, sender).alias("from_id"),
        F.when(is_object, text).alias("text"),
        violations.alias("violations"),
    ).withColumn("valid", F.size("violations") == 0)


STAGED_COLUMNS = [
    *DUMP_MESSAGE_KEY,
    "id",
    "date",
    "edit_date",
    "reply_to_message_id",
    "out",
    "from_id",
    "text",
    "valid",
]


def stage_messages(dump_messages: DataFrame) -> DataFrame:
    """One typed row per distinct dump message, with ``valid`` false where it cannot be typed."""
    return stage(dump_messages).select(*STAGED_COLUMNS)


def unwrap_peer_ids(dump_messages: DataFrame) -> DataFrame:
    """The sender id of each parsable dump message."""
    return stage(dump_messages).filter("is_object").select(*DUMP_MESSAGE_KEY, "from_id")


def flatten_text(dump_messages: DataFrame) -> DataFrame:
    """The one text of each parsable dump message: non-empty ``text``, else non-empty ``message``, else ''."""
    return (
        stage(dump_messages)
        .filter(F.col("is_object") & F.col("text").isNotNull())
        .select(*DUMP_MESSAGE_KEY, "text")
    )
