"""Table writes: whole-table replace, insert-once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators.gold import new_rows


def overwrite_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (running twice gives the same table)."""
    df.write.mode("overwrite").parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def absent_rows(df: DataFrame, path: str, keys: list[str], prune_on: str | None = None,
                schema=None, source: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose key is not yet in the table at ``path`` (all when it is empty).

    ``prune_on`` names a partition column that is a function of the key
    (gold's event_date comes from created_at): only the existing partitions
    holding the incoming values are read for the anti join. ``source`` is the
    table whose rows ``df`` picks from, if any: the values are then read there,
    so that the picking is not done twice.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        return df
    reader = spark.read.schema(schema) if schema is not None else spark.read
    existing = reader.parquet(path)
    if prune_on:
        values = [r[0] for r in (source or df).select(prune_on).distinct().collect()]
        known = [v for v in values if v is not None]
        cond = F.col(prune_on).isin(known) if known else F.lit(False)
        if len(known) < len(values):
            cond = cond | F.col(prune_on).isNull()
        existing = existing.where(cond)
    return new_rows(df, existing, keys)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append to a Parquet table, optionally partitioned.

    A partitioned write is rebalanced on the partition columns first: each
    task writes few partition folders, and adaptive execution splits a busy
    day and merges small ones, so file sizes stay even.
    """
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def insert_if_absent(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None,
                     prune_on: str | None = None, schema=None) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path``.

    ``df`` must already hold one row per key. A rerun adds nothing, and a
    retried write is safe because the anti join skips rows that landed.
    Assumes a single writer per table.
    """
    append_rows(absent_rows(df, path, keys, prune_on, schema), path, partition_by)


def to_json_rows(df: DataFrame) -> DataFrame:
    """Each row as one JSON object text; null fields are left out."""
    return df.select(F.to_json(F.struct(*df.columns)).alias("json"))
