"""Text expressions: mojibake repair, tokenising, hashtags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of Unicode letters; digits, punctuation, emoji and blanks split runs.
LETTER_RUN = r"\p{L}+"
# A hashtag body: letters, digits and underscores after '#'.
HASHTAG = r"#([\p{L}\p{N}_]+)"


def repair_mojibake(text: Column) -> Column:
    """Undo UTF-8 that was read as Latin-1.

    When every character is at most U+00FF and its Latin-1 bytes are valid
    UTF-8, the decoded bytes replace the text; anything else is left alone,
    so ASCII never changes and correct accents or emoji stay as they are.
    The Latin-1 guard comes first because encoding a wider character fails.
    """
    latin1_only = ~text.rlike(r"[^\x{0}-\x{FF}]")
    redecoded = F.try_validate_utf8(F.encode(text, "ISO-8859-1").cast("string"))
    return F.when(latin1_only, F.coalesce(redecoded, text)).otherwise(text)


def letter_tokens(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters, in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(LETTER_RUN), 0)


def hashtags(text: Column) -> Column:
    """Distinct lower-cased hashtags of a text, without the '#'."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(HASHTAG), 1))
