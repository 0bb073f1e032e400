"""Audits how document filters act on each other when they run one after another.

Every filter leaves one relation: the ids of the rows that fail it, judged on the
whole table. What a filter removes then depends only on the set of filters that ran
before it, not on their order. So the rows are joined with each relation once
and counted by the set of filters that they fail; joins between these classes
and the relations' classes give every order's survivors, removals and losses.
"""

from __future__ import annotations

import re
from itertools import permutations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import open_table, per_value
from postline.session import run_dir

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = re.compile(rb"[#$%&*|]")


def _text_faults(text: str | None) -> list[str]:
    """The letters of the text rules that a text fails."""
    raw = (text or "").encode()
    words = raw.split()
    failed = {"A": len(words) < 200,
              "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * (len(raw) - len(raw.translate(None, CAPITALS))) > 3 * len(text or ""),
              "D": SYMBOLS.search(raw) is not None}
    return [letter for letter, fails in failed.items() if fails]


def failing_rows(df: DataFrame, folder: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The rows with a key of their own (key, doc_id, part), and for each filter the stored keys of those that fail it.

    df: doc_id, text, part. The filters:

    A: fewer than 200 words
    B: fewer than half of the words are distinct
    C: more than 3 percent of the characters are capitals A-Z
    D: holds a character of #$%&*|
    E: a row with a smaller id has the same text; a row without an id comes after all others

    A null text counts as empty.
    """
    faults = per_value(lambda: lambda texts: pa.array(map(_text_faults, texts), pa.list_(pa.string())), "array<string>")
    df.select(F.monotonically_increasing_id().alias("key"), "doc_id", "part", faults(F.col("text")).alias("faults"),
              F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("same")).write.parquet(f"{folder}/judged")
    spark = df.sparkSession
    judged = spark.read.parquet(f"{folder}/judged")
    first = judged.groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    relations = {letter: judged.where(F.array_contains("faults", letter)) for letter in "ABCD"}
    relations["E"] = judged.join(first, "same").where("doc_id is null or doc_id > first")
    for letter, relation in relations.items():
        relation.select("key").write.parquet(f"{folder}/fails-{letter}")
    return judged.select("key", "doc_id", "part"), {letter: spark.read.parquet(f"{folder}/fails-{letter}") for letter in relations}


def _in(keys: DataFrame, key: str, of: str) -> Column:
    """Whether a row's ``of`` is a key of a relation: a left-semi join that keeps the other rows.

    The relation and the tables it comes from must have no column named ``of``.
    """
    return keys.where(F.col(key) == F.col(of).outer()).exists()


def classes_by_failure(rows: DataFrame, relations: dict[str, DataFrame], good: DataFrame, toxic: DataFrame) -> DataFrame:
    """Rows that fail the same filters, counted: part, failed (array), n, good, toxic.

    rows: key, doc_id, part; good, toxic: doc_id of labelled documents.
    """
    marked = rows.select("part", F.col("key").alias("row_key"), F.col("doc_id").alias("row_id")).select(
        "part", *(_in(keys, "key", "row_key").alias(letter) for letter, keys in relations.items()),
        _in(good, "doc_id", "row_id").alias("good"), _in(toxic, "doc_id", "row_id").alias("toxic"))
    failed = F.array_compact(F.array(*(F.when(F.col(letter), F.lit(letter)) for letter in relations)))
    return marked.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def audit_orders(classes: DataFrame, letters: str) -> DataFrame:
    """For each part, order of the filters and step: what the step's filter keeps, removes and loses."""
    spark = classes.sparkSession
    orders = ["".join(order) for order in permutations(letters)]
    earlier = sorted({("".join(sorted(order[:at])), order[at]) for order in orders for at in range(len(letters))})
    steps = spark.createDataFrame(
        [(order, at + 1, "".join(sorted(order[:at])), order[at]) for order in orders for at in range(len(letters))],
        "filter_order string, step int, earlier string, filter string")

    # every class before every possible step; a step is its filter and the set of those before it
    before = classes.withColumn("step", F.explode(F.array(*(
        F.struct(F.lit(e).alias("earlier"), F.lit(f).alias("filter")) for e, f in earlier)))).select("*", "step.*").drop("step")
    fails = classes.select("part", "failed", F.explode("failed").alias("filter"))
    names = ["part", "failed"]
    gone = before.select(*names, "earlier", F.explode(F.split("earlier", "")).alias("filter")).join(
        fails, [*names, "filter"], "left_semi").select(*names, "earlier").distinct()
    alive = before.join(gone, [*names, "earlier"], "left_anti")
    removed = alive.join(fails, [*names, "filter"], "left_semi")
    kept = alive.join(fails, [*names, "filter"], "left_anti")
    redundant = before.join(fails, [*names, "filter"], "left_semi").join(gone, [*names, "earlier"], "left_semi")
    alone = before.join(fails, [*names, "filter"], "left_semi").where(F.size("failed") == 1)

    def counted(fates: DataFrame, **values: str) -> DataFrame:
        return fates.select("part", "earlier", "filter", *(
            F.col(values[c]).alias(c) if c in values else F.lit(0).cast("long").alias(c) for c in COUNTS))
    fates = (counted(before).unionByName(counted(kept, kept="n"))
             .unionByName(counted(removed, removed="n", good_lost="good", toxic_lost="toxic"))
             .unionByName(counted(redundant, redundant="n")).unionByName(counted(alone, unique_fails="n")))
    sums = fates.groupBy("part", "earlier", "filter").agg(*(F.sum(c).alias(c) for c in COUNTS))
    table = steps.join(sums, ["earlier", "filter"])
    shares = table.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return table.join(shares, ["part", "filter"]).select("part", "filter_order", "step", *COUNTS, "shapley")


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]


def filter_interactions(df: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per language, order of the five filters and step of that order.

    df: doc_id, text, lang; labels: doc_id, quality, toxic. A null language is
    the empty part. Every row counts by itself, so ids may repeat or be null; a
    row is good or toxic if any label of its id says so. An empty table has no
    parts. Intermediate tables go to the shared folder.
    """
    spark, folder = df.sparkSession, run_dir(df.sparkSession, "filter-audit")
    rows, relations = failing_rows(df.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part")), folder)
    good, toxic = (labels.where(F.col(c) == 1).select("doc_id") for c in ("quality", "toxic"))
    classes = classes_by_failure(rows, relations, good, toxic)
    classes.write.parquet(f"{folder}/classes")
    return audit_orders(spark.read.parquet(f"{folder}/classes"), "".join(relations))


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five document filters interact, for every language and order."""
    return filter_interactions(open_table(spark, data_dir, "documents"), open_table(spark, data_dir, "labels"))
