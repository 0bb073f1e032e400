"""Rows deleted from stored files, on a small invented table."""

from pyspark.sql import functions as F

from postline.sinks import updates


def test_files_are_written_again_without_a_sort(spark, tmp_path):
    path = f"{tmp_path}/table"
    spark.range(1000).repartition(7).write.parquet(path)
    stored = updates.stored_rows(spark, path)
    files = sorted(r[0] for r in stored.select(updates.FILE).distinct().collect())
    parts = updates._file_by_file(stored, files)
    assert "Sort" not in parts._jdf.queryExecution().executedPlan().toString()
    places = parts.select(F.spark_partition_id().alias("part"), updates.FILE).distinct().collect()
    assert sorted(tuple(r) for r in places) == list(enumerate(files))

    # one file loses all its rows, the others the even ones
    before = {(r["id"], r[updates.FILE]) for r in stored.collect()}
    removed = updates.delete_rows(spark, path, lambda rows: rows.where((F.col("id") % 2 == 0) | (F.col(updates.FILE) == files[3])))
    left = {(i, file) for i, file in before if i % 2 and file != files[3]}
    assert {(r["id"], r[updates.FILE]) for r in updates.stored_rows(spark, path).collect()} == left
    assert removed == len(before) - len(left)
