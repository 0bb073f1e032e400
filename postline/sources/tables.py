"""Readers for the landed Parquet tables.

Each table lives in ``<data_dir>/<name>.parquet``. Reads are lazy, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postline.schemas import MESSAGE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Open one landed table by name (scan only; nothing is read yet)."""
    return spread(spark.read.parquet(table_path(data_dir, name)))


# Tables smaller than this are cheap to scan in one task and are not spread.
SPREAD_MIN_BYTES = 1 << 20


def _input_bytes(spark: SparkSession, paths: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when Spark would read it in fewer tasks.

    Per-row work (parsing, repair, translation, scoring, array handling) is
    the costly part of most jobs, and a file with one row group would leave
    cores idle. A scan with at least as many splits as cores keeps them all,
    and a small table is left alone.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores and _input_bytes(spark, df.inputFiles()) >= SPREAD_MIN_BYTES:
        return df.repartition(cores)
    return df


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message bus as a batch table with its declared schema."""
    return spread(spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(data_dir, "post_messages")))


def scan_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Open a catalog table by name, or a Parquet folder by path.

    Catalog tables partitioned by date may have gained partitions written by
    path, so they are recovered before the read.
    """
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    if spark.catalog.tableExists(name_or_path):
        partitioned = spark.sql(f"DESCRIBE TABLE EXTENDED {name_or_path}").where("col_name = '# Partition Information'")
        if not partitioned.isEmpty():
            spark.catalog.recoverPartitions(name_or_path)
    return spark.table(name_or_path)
