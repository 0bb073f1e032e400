"""Declared schemas of the bus, the three post layers and the side tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine post fields of the wire format, in the order the layers store them.
WIRE_FIELDS = [
    "author_id", "created_at", "edit_history_tweet_ids", "geo", "lang",
    "source", "text", "matching_rules", "tag",
]

# Columns added by bronze after the nine wire fields.
BRONZE_EXTRA = ["id", "event_ts", "event_date"]
BRONZE_COLUMNS = WIRE_FIELDS + BRONZE_EXTRA
SILVER_COLUMNS = BRONZE_COLUMNS + ["text_en"]
LABEL_COLUMNS = ["sentiment_analysis", "emotion_analysis", "topic_detector"]
# Gold stores the nine wire fields, text_en and the labels, then the bronze extras.
GOLD_COLUMNS = WIRE_FIELDS + ["text_en"] + LABEL_COLUMNS + BRONZE_EXTRA
# The thirteen stored columns of the gold layer as dashboards present them.
GOLD_VIEW_COLUMNS = WIRE_FIELDS + ["text_en"] + LABEL_COLUMNS

GOLD_KEY = ["author_id", "created_at"]


def _strings(names):
    return [T.StructField(n, T.StringType(), True) for n in names]


# The "data" object of a message, with the post id next to the nine fields.
DATA_SCHEMA = T.StructType(_strings(["id"] + WIRE_FIELDS))

CORRUPT_COLUMN = "_corrupt_record"

# A whole message: the data object plus rules a producer may put beside it.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", DATA_SCHEMA, True),
    T.StructField("matching_rules", T.StringType(), True),
    T.StructField("tag", T.StringType(), True),
    T.StructField(CORRUPT_COLUMN, T.StringType(), True),
])

# The same message with data kept as raw JSON text; only fails on broken JSON.
RAW_ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", T.StringType(), True),
    T.StructField(CORRUPT_COLUMN, T.StringType(), True),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("body", T.BinaryType(), True),
    T.StructField("bus_partition", T.StringType(), True),
    T.StructField("bus_offset", T.StringType(), True),
    T.StructField("sequence_number", T.LongType(), True),
    T.StructField("enqueued_time", T.TimestampType(), True),
    T.StructField("partition_key", T.StringType(), True),
])

_BRONZE_TYPES = {"event_ts": T.TimestampType(), "event_date": T.DateType()}


def _layer(names):
    return T.StructType([
        T.StructField(n, _BRONZE_TYPES.get(n, T.StringType()), True) for n in names])


BRONZE_SCHEMA = _layer(BRONZE_COLUMNS)
SILVER_SCHEMA = _layer(SILVER_COLUMNS)
GOLD_SCHEMA = _layer(GOLD_COLUMNS)
GOLD_VIEW_SCHEMA = _layer(GOLD_VIEW_COLUMNS)

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("bus_partition", T.StringType(), True),
    T.StructField("sequence_number", T.LongType(), True),
    T.StructField("enqueued_time", T.TimestampType(), True),
    T.StructField("body", T.BinaryType(), True),
    T.StructField("reason", T.StringType(), True),
])

PREDICTION = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType(), True),
    T.StructField("score", T.DoubleType(), True),
]))

MODEL_OUTPUT_SCHEMA = T.StructType([
    T.StructField("post_id", T.StringType(), True),
    T.StructField("model_version", T.StringType(), True),
    T.StructField("scored_at", T.TimestampType(), True),
    T.StructField("sentiment", PREDICTION, True),
    T.StructField("emotion", PREDICTION, True),
    T.StructField("topic", PREDICTION, True),
])

USER_RECORD_SCHEMA = T.StructType(_strings(["id", "name", "username"]))
