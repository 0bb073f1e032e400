"""Helpers shared by the text operators: per-text Arrow functions and span digests."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.sources.tables import table_path

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPANS_DDL = "array<struct<kind:string,start:int,end:int>>"


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One landed table, scanned in Spark's own splits."""
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of the table has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once their plans are garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def per_value(prepare: Callable[[], Callable[[list], pa.Array]], ddl: str) -> Callable[[Column], Column]:
    """A column function that runs Python on Arrow batches.

    ``prepare`` runs once per task and returns the function that turns a list
    of values into an Arrow array; tables and caches it builds live as long
    as the task. Other columns of the row stay in the JVM.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = prepare()
        for batch in batches:
            yield apply(batch.to_pylist())
    return lambda column: F.arrow_udf(run, ddl)(column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(found: DataFrame, base_kinds: list[str]) -> DataFrame:
    """Per document: spans of each base kind, a digest of those spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(base_kinds))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in base_kinds]
    return found.select("doc_id", *counts, F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("spans")).alias("spans"))
