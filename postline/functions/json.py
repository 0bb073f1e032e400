"""Message decoding expressions.

A message is accepted when its body is valid UTF-8 holding exactly one JSON
object whose ``data`` member is an object. Raw control characters inside
strings are allowed, as the feed sends raw newlines. Rejects carry the first
reason that applies: not_utf8, bad_json or no_data.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postline.schemas import CORRUPT_COLUMN, ENVELOPE_SCHEMA, RAW_ENVELOPE_SCHEMA

JSON_OPTIONS = {
    "allowUnquotedControlChars": "true",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
}

# The same grammar for values that have no column for broken text.
VALUE_OPTIONS = {k: v for k, v in JSON_OPTIONS.items() if k.startswith("allow")}

NOT_UTF8 = "not_utf8"
BAD_JSON = "bad_json"
NO_DATA = "no_data"


def body_text(body: Column) -> Column:
    return body.cast("string")


def envelope(text: Column) -> Column:
    """Parse the message against the envelope schema (data fields as strings)."""
    return F.from_json(text, ENVELOPE_SCHEMA, JSON_OPTIONS)


def reject_reason(text: Column, env: Column) -> Column:
    """Why a message cannot become a post, or null when it is accepted.

    The parser stops after the first JSON value. Followed by one more element
    inside brackets, a text that is exactly one value makes an array of two;
    a second object or junk after the first makes another array or none. The
    value must also start with '{' once JSON blanks are trimmed. A data member that
    is not an object makes the typed parse fail; the untyped parse, evaluated
    only for those rows, tells that apart from broken JSON.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    bracketed = F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", VALUE_OPTIONS)
    one_object = trimmed.startswith("{") & trimmed.endswith("}") & F.coalesce(F.size(bracketed) == 2, F.lit(False))
    untyped = F.from_json(text, RAW_ENVELOPE_SCHEMA, JSON_OPTIONS)
    return (F.when(~F.is_valid_utf8(text), F.lit(NOT_UTF8))
            .when(env.isNull() | ~one_object, F.lit(BAD_JSON))
            .when(env[CORRUPT_COLUMN].isNull() & env["data"].isNotNull(), F.lit(None))
            .when(env[CORRUPT_COLUMN].isNull(), F.lit(NO_DATA))
            .when(untyped.isNotNull() & untyped[CORRUPT_COLUMN].isNull(), F.lit(NO_DATA))
            .otherwise(F.lit(BAD_JSON)))
