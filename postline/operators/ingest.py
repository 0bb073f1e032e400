"""From bus messages to bronze posts.

The body is parsed once per message; accepted messages become bronze rows
and rejected ones go to quarantine with the reason. Every operator here is a
row-wise projection or filter, so it needs no shuffle and runs unchanged on
a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postline.functions import json as J
from postline.functions.text import repair_mojibake
from postline.functions.time import event_time
from postline.schemas import BRONZE_COLUMNS, WIRE_FIELDS

_TEXT = "_body_text"
_ENV = "_envelope"
REASON = "reason"

# Bus columns that travel with a post when a report needs them.
BUS_COLUMNS = ["bus_partition", "sequence_number", "enqueued_time"]


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed envelope and the reject reason (null when accepted)."""
    text = J.body_text(F.col("body"))
    # The parse is produced by a generator so that filters on its result
    # cannot be pushed beneath it and repeat the parse once per reference.
    once = F.inline(F.array(F.struct(text.alias(_TEXT), J.envelope(text).alias(_ENV))))
    parsed = messages.select("*", once)
    return parsed.withColumn(REASON, J.reject_reason(F.col(_TEXT), F.col(_ENV)))


def decode_posts(messages: DataFrame) -> DataFrame:
    """The nine wire fields of every message, read leniently.

    One row per message. Only the data object is read: rules beside it are
    ignored, members outside the nine vanish, and a message that is not an
    accepted JSON object gives nine nulls. Nested values are kept as compact
    JSON text. No text repair happens here.
    """
    parsed = parse_messages(messages)
    ok = F.col(REASON).isNull()
    return parsed.select(*[
        F.when(ok, F.col(f"{_ENV}.data.{name}")).alias(name) for name in WIRE_FIELDS])


def _post_columns(keep: list[str]) -> list:
    data = f"{_ENV}.data"
    cols = []
    for name in WIRE_FIELDS:
        if name == "text":
            cols.append(repair_mojibake(F.col(f"{data}.text")).alias("text"))
        elif name in ("matching_rules", "tag"):
            # A producer may put rules inside data or beside it; inside wins.
            cols.append(F.coalesce(F.col(f"{data}.{name}"), F.col(f"{_ENV}.{name}")).alias(name))
        else:
            cols.append(F.col(f"{data}.{name}").alias(name))
    cols.append(F.col(f"{data}.id").alias("id"))
    return cols + [F.col(k) for k in keep]


def accepted_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bronze rows: one per accepted message, replays and repeats kept.

    Text is repaired (UTF-8 read as Latin-1 is restored), rules come from the
    data object first and from beside it otherwise, and event_ts/event_date
    are created_at read as an ISO-8601 UTC time. ``keep`` names message
    columns (such as enqueued_time) to carry along after the bronze columns.
    """
    keep = list(keep or [])
    parsed = parse_messages(messages).where(F.col(REASON).isNull())
    posts = parsed.select(*_post_columns(keep))
    posts = posts.withColumn("event_ts", event_time(F.col("created_at")))
    posts = posts.withColumn("event_date", F.to_date(F.col("event_ts")))
    return posts.select(*BRONZE_COLUMNS, *keep)


def quarantine(messages: DataFrame) -> DataFrame:
    """Every message that cannot become a post, with its bytes and reason."""
    return (parse_messages(messages)
            .where(F.col(REASON).isNotNull())
            .select("bus_partition", "sequence_number", "enqueued_time", "body", REASON))


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted bronze rows, quarantined messages); together they cover all rows."""
    return accepted_posts(messages), quarantine(messages)


def repair_report(messages: DataFrame) -> DataFrame:
    """Decoded text beside its repaired form, for accepted posts with text."""
    parsed = parse_messages(messages).where(F.col(REASON).isNull())
    text = F.col(f"{_ENV}.data.text")
    out = parsed.where(text.isNotNull()).select(
        F.col(f"{_ENV}.data.id").alias("id"), text.alias("text"),
        repair_mojibake(text).alias("repaired"))
    return out.withColumn("changed", F.col("text") != F.col("repaired"))


def publish_messages(posts: DataFrame) -> DataFrame:
    """Turn posts back into bus messages: {"data": {nine fields}} as UTF-8 bytes.

    Null fields are left out, so decoding the bodies again gives back the
    same nine values.
    """
    data = F.struct(*[F.col(n).cast("string").alias(n) for n in WIRE_FIELDS])
    body = F.to_json(F.struct(data.alias("data"))).cast("binary")
    return posts.select(F.col("id"), body.alias("body"))


def select_post_fields(posts: DataFrame, fields: list[str]) -> DataFrame:
    """Keep only the named post fields (the scan then reads only what they need)."""
    return posts.select(*fields)
