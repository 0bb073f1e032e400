"""Secret scanning over every stored version of a text, each distinct text once.

A ledger records which texts (by SHA-256) were scanned under which rule
version and what was found. A run scans only the texts that the ledger lacks
for the current rules, then joins the findings back to every row that holds
such a text. All work is done with Spark SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import SPANS_DDL, open_table, span_report
from postline.session import run_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, dropped if group ``group`` has fewer than ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A private key from its BEGIN line to the next END line. Where that is missing, up to the end of the base64 lines, which
#: may follow headers. Line ends may be written as backslash-n. Possessive, so that long keys need no deep stack.
_KEY_LABEL = r"[A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
_LINE_END = r"(?:\s|\\++[nr])"
PRIVATE_KEY = (rf"-----BEGIN {_KEY_LABEL}(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END {_KEY_LABEL}"
               rf"|(?:{_LINE_END}++[A-Za-z-]++:[^\r\n\\]*+)*+(?:{_LINE_END}*+[A-Za-z0-9+/=]{{16,}}+)++"
               rf"(?:(?:[\r\n]|\\++[nr])++[A-Za-z0-9+/]++=*+(?=[\r\n\\\"']|\z))?)")

BASE_KINDS = ["assign", "access", "hex"]
#: In the order that breaks ties between spans with one start.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("service_token", r"(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abpr]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
]
#: Changes whenever a rule does, so that known texts are scanned again.
RULE_VERSION = "2026-2"

LEDGER_DDL = f"blob binary, rule_version string, spans {SPANS_DDL}"


def blob_id(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def rule_spans(text: Column, rule: Rule) -> Column:
    """Leftmost, non-overlapping matches of one rule as (kind, start, end) in code points.

    The pieces between matches and the matches themselves alternate, so their
    running lengths give the offsets.
    """
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(found, F.length).alias("size"), F.transform(kept, F.length).alias("checked"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS_DDL).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        at = state["at"] + part["gap"]
        end = at + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(F.lit(rule.kind).alias("kind"), at.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["checked"] >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))
    walked = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, pattern), walked).otherwise(F.array().cast(SPANS_DDL))


def secret_spans(text: Column, rules: list[Rule] = RULES) -> Column:
    """All secrets in a text, by start, then in the order of the rules."""
    def ranked(rank: int, rule: Rule) -> Column:
        return F.transform(rule_spans(text, rule), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    ordered = F.sort_array(F.concat(*[ranked(i, rule) for i, rule in enumerate(rules)]))
    return F.transform(ordered, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                   s["end"].alias("end")))


def scan_new(df: DataFrame, ledger: DataFrame | None = None, text: str = "text",
             rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows for the texts that ``ledger`` has not seen under this rule version.

    Copies of a text meet before the scan and are scanned once. A text with
    no secrets gets an empty array, so it is not scanned again either.
    """
    texts = df.select(blob_id(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == rule_version).select("blob")
        texts = texts.join(seen, "blob", "left_anti")
    once = texts.groupBy("blob").agg(F.first("_text").alias("_text"))
    return once.select("blob", F.lit(rule_version).alias("rule_version"), secret_spans(F.col("_text")).alias("spans"))


def update_ledger(df: DataFrame, path: str, text: str = "text", rule_version: str = RULE_VERSION) -> DataFrame:
    """Scan what is new, append it to the ledger stored at ``path``, and return the whole ledger."""
    spark = df.sparkSession
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    exists = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jvm_path)
    known = spark.read.schema(LEDGER_DDL).parquet(path) if exists else None
    scan_new(df, known, text, rule_version).write.mode("append").parquet(path)
    return spark.read.schema(LEDGER_DDL).parquet(path)


def add_findings(df: DataFrame, ledger: DataFrame, text: str = "text", result: str = "spans",
                 rule_version: str = RULE_VERSION) -> DataFrame:
    """Add each row's secrets from the ledger as an array of (kind, start, end).

    Every row that holds a text gets that text's findings, repeated rows
    included. Null and empty texts have none. An existing column named
    ``result`` is replaced.
    """
    found = (ledger.where((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
             .select(F.col("blob").alias("_blob"), F.col("spans").alias("_found")))
    kept = [F.col(c) for c in df.columns if c.lower() != result.lower()]
    return (df.withColumn("_blob", blob_id(F.col(text))).join(found, "_blob", "left")
            .select(*kept, F.coalesce("_found", F.array().cast(SPANS_DDL)).alias(result)))


def mask_spans(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """A text with each span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(gap, F.lit(mask))))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.coalesce(parts, state["parts"]).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, finish)).otherwise(text)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of secrets per kind and where they stand."""
    docs = open_table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = update_ledger(docs, run_dir(spark, "secret-ledger"))
    return span_report(add_findings(docs, ledger), BASE_KINDS)
