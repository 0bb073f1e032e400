"""Quality rules: a table of thresholds over text measures, compiled into one Spark projection.

The measures are word counts, symbols, stop words, and repeated lines and
phrases. No Python runs on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import let, open_table

BLANK = r"[ \x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, Spanish, French and German.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "with", "was", "this", "from",
    "de", "la", "que", "el", "los", "las", "del", "por", "una", "es",
    "le", "les", "des", "et", "est", "une", "dans", "pour", "qui", "sur",
    "der", "die", "und", "den", "das", "von", "mit", "ist", "ein", "nicht",
]


@dataclass(frozen=True)
class Threshold:
    """A document fails if ``measure`` is below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: A text passes if every measure is within its limits.
RULES = [
    Threshold("n_words", least=50),
    Threshold("repeat_word_ratio", most=0.5),
    Threshold("mean_word_length", least=2, most=12),
    Threshold("symbol_word_ratio", most=0.1),
    Threshold("stop_word_kinds", least=2),
    Threshold("dup_line_ratio", most=0.5),
]


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window which the text holds twice or more.

    Windows are sorted by hash, so that equal ones are neighbours.
    """
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def covered(ordered: Column) -> Column:
        repeated = F.filter(ordered, lambda w, i: (w["hash"] == F.get(ordered, i + 1)["hash"])
                            | ((i > 0) & (w["hash"] == F.get(ordered, F.greatest(i - 1, F.lit(0)))["hash"])))
        return F.size(F.array_distinct(F.flatten(
            F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))))
    return let(F.sort_array(windows), covered)


def text_measures(text: Column) -> Column:
    """All measures of a text as one struct; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.regexp_like(line, F.lit(r"[^ \x09-\x0D]")))

    def measure(words: Column) -> Column:
        lower = F.transform(words, F.lower)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            _repeat_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.array_intersect(lower, F.array(*map(F.lit, STOP_WORDS)))).cast("long").alias("stop_word_kinds"))
    return let(F.array_remove(F.split(text, BLANK, -1), ""), measure)


def ratios(m: Column) -> dict[str, Column]:
    """Every measure that a rule can name, from the struct of counts; ratios of empty texts are 0."""
    def per(part: str, whole: str) -> Column:
        return F.when(m[whole] > 0, m[part] / m[whole]).otherwise(0.0)
    return {
        "n_words": m["n_words"], "n_symbols": m["n_symbols"], "n_lines": m["n_lines"],
        "stop_word_kinds": m["stop_word_kinds"],
        "mean_word_length": per("word_chars", "n_words"), "symbol_word_ratio": per("n_symbols", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"), "repeat_word_ratio": per("n_repeat_words", "n_words"),
    }


def failed_rules(measures: Column, rules: list[Threshold] = RULES) -> Column:
    """The names of the measures outside their limits."""
    values = ratios(measures)
    failed = []
    for rule in rules:
        value = values[rule.measure]
        low = value < rule.least if rule.least is not None else F.lit(False)
        high = value > rule.most if rule.most is not None else F.lit(False)
        failed.append(F.when(low | high, F.lit(rule.measure)))
    return F.array_compact(F.array(*failed))


def add_quality(df: DataFrame, rules: list[Threshold] = RULES, text: str = "text",
                measures: str = "measures", failed: str = "failed_rules") -> DataFrame:
    """Add the measures of each whole text and the rules it fails.

    A text passes if ``failed`` is empty; null, empty and blank texts have no
    words and fail. Existing columns with these names are replaced.
    """
    # one expression holds both, so that a filter on the failed rules measures each text once
    judged = let(text_measures(F.col(text)), lambda m: F.struct(m.alias("m"), failed_rules(m, rules).alias("f")))
    kept = [c for c in df.columns if c.lower() not in (measures.lower(), failed.lower())]
    return df.withColumn("_judged", judged).select(*kept, F.col("_judged.m").alias(measures),
                                                   F.col("_judged.f").alias(failed))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, whether it fails the basic rules, and whether it passes all rules."""
    judged = add_quality(open_table(spark, data_dir, "documents").select("doc_id", "text"))
    m = F.col("measures")
    base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return judged.select("doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                    "n_repeat_words")],
                         base_failed.alias("base_failed"), (~base_failed & (F.size("failed_rules") == 0)).alias("kept"),
                         "failed_rules")
