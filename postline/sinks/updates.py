"""Updates and deletes in stored Parquet tables, file by file.

Only files that hold a changed row are written again. Each new file takes the
old one's name in a single rename. So a reader finds the old or the new rows of
a file and never a gap, a stream that follows the table does not take the file
for new data, and a job that was stopped half way is finished by running it again.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.session import run_dir

#: Where a stored row lies: its file, and its place in the file.
FILE, ROW = "_file", "_row"


def stored_rows(spark: SparkSession, path: str, schema=None, files: list[str] | None = None) -> DataFrame:
    """The rows of a table, or of some of its files, with the place where each lies."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    rows = reader.parquet(path) if files is None else reader.option("basePath", path).parquet(
        *(_path(spark, file).toString() for file in files))
    return rows.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))


def delete_rows(spark: SparkSession, path: str, doomed: Callable[[DataFrame], DataFrame], schema=None,
                partition_by: tuple[str, ...] = ()) -> int:
    """Delete rows of the table at ``path``; how many there were.

    ``doomed`` gets the stored rows and returns those to delete; it keeps the
    columns FILE and ROW. A file that loses all its rows stays as an empty one.
    """
    gone = _settled(doomed(stored_rows(spark, path, schema)).select(FILE, ROW), "deleted")
    files = _files(gone)
    if files:
        kept = stored_rows(spark, path, schema, files).join(gone, [FILE, ROW], "left_anti")
        _replace(kept, files, path, partition_by)
    return gone.count()


def update_rows(spark: SparkSession, path: str, changes: DataFrame, values: dict[str, str], schema=None,
                partition_by: tuple[str, ...] = ()) -> None:
    """Give stored rows new values.

    changes: FILE and ROW of each changed row (each once) and its new values;
    ``values`` names, for each changed column, the column of ``changes`` that
    holds its new value. Columns of ``partition_by`` cannot change. ``changes``
    must be stored, since the table changes below it.
    """
    files = _files(changes)
    if files:
        new = changes.select(FILE, ROW, F.struct(*values.values()).alias("_new"))
        rows = stored_rows(spark, path, schema, files)
        updated = rows.join(new, [FILE, ROW], "left").select(*(
            (F.when(F.col("_new").isNotNull(), F.col("_new")[values[c]]).otherwise(F.col(c)).alias(c) if c in values else F.col(c))
            for c in rows.columns))
        _replace(updated, files, path, partition_by)


def _settled(rows: DataFrame, name: str) -> DataFrame:
    """The rows as they are now, whatever happens to the tables they come from."""
    folder = run_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


def _files(rows: DataFrame) -> list[str]:
    return sorted(r[0] for r in rows.select(FILE).distinct().collect())


def _path(spark: SparkSession, uri: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))


def _resized(spark: SparkSession, log: str, sizes: dict[str, int], staged: str) -> list[tuple]:
    """New versions, under ``staged``, of the log files in which a stream keeps the sizes of the files it wrote.

    A table that no stream writes has no such log. Each line but the first is
    the JSON record of one file.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    folder = jvm.org.apache.hadoop.fs.Path(log)
    fs, swaps = folder.getFileSystem(conf), []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        stream = fs.open(status.getPath())
        version, *lines = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
        stream.close()
        files = [json.loads(line) for line in lines if line]
        if any(unquote(urlparse(file["path"]).path) in sizes for file in files):
            for file in files:
                file["size"] = sizes.get(unquote(urlparse(file["path"]).path), file["size"])
            new = jvm.org.apache.hadoop.fs.Path(f"{staged}/log-{len(swaps)}")
            out = fs.create(new)
            out.write("\n".join([version, *map(json.dumps, files)]).encode())
            out.close()
            swaps.append((new, status.getPath()))
    return swaps


def _file_by_file(rows: DataFrame, files: list[str]) -> DataFrame:
    """The rows in one partition for each file, in any order.

    Nothing is sorted, so a task passes rows on as they come and its memory
    does not grow with the file.
    """
    numbers = rows.sparkSession.createDataFrame(list(enumerate(files)), f"_number int, {FILE} string")
    return rows.join(F.broadcast(numbers), FILE).repartitionById(len(files), "_number").drop("_number")


def _replace(rows: DataFrame, files: list[str], path: str, partition_by: tuple[str, ...]) -> None:
    """Make ``rows`` the content of ``files``; each row names its file in FILE."""
    spark = rows.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    staged = run_dir(spark, "rewritten")
    content = rows.drop(*partition_by, ROW)
    _file_by_file(content, files).drop(FILE).write.option("maxRecordsPerFile", 0).parquet(f"{staged}/rows")
    content.drop(FILE).limit(0).coalesce(1).write.parquet(f"{staged}/none")

    fs = hadoop.Path(staged).getFileSystem(conf)
    # a partition's number is the first part of its file's name; one without rows may have no file
    written = {int(s.getPath().getName().split("-")[1]): s.getPath() for s in fs.globStatus(hadoop.Path(f"{staged}/rows/part-*")) or []}
    empty = fs.globStatus(hadoop.Path(f"{staged}/none/part-*"))[0].getPath()
    swaps = []
    for number, file in enumerate(files):
        old, new = _path(spark, file), written.get(number)
        if new is None:
            new = hadoop.Path(f"{staged}/empty-{number}.parquet")
            hadoop.FileUtil.copy(fs, empty, fs, new, False, conf)
        swaps.append((new, old))
    swaps += _resized(spark, f"{path}/_spark_metadata", {old.toUri().getPath(): fs.getFileStatus(new).getLen() for new, old in swaps}, staged)
    files_of = hadoop.FileContext.getFileContext(hadoop.Path(staged).toUri(), conf)
    rename = getattr(hadoop, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(rename, 1)
    overwrite[0] = rename.OVERWRITE
    for new, old in swaps:
        files_of.rename(new, old, overwrite)
