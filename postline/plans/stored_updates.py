"""Jobs that correct stored tables: new labels, days decoded again, erased accounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators import gold as G
from postline.operators import ingest
from postline.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, LABEL_COLUMNS, SILVER_SCHEMA
from postline.session import run_dir
from postline.sinks.updates import FILE, ROW, delete_rows, stored_rows, update_rows

ARCHIVE_SCHEMA = "body binary, enqueued_time timestamp, ingest_date date"


def relabel_gold(spark: SparkSession, gold_path: str, model_outputs: DataFrame) -> DataFrame:
    """Give every stored gold row the labels of its post's latest scoring run; the rows that changed.

    Gold is partitioned by event_date. Rows are neither added nor removed, and
    only files with a changed row are written. A post without a run has no
    labels. One row per changed row: its key and id, the old and the new labels.
    """
    labels = G.latest_model_labels(model_outputs).select("post_id", *(
        F.col(model).alias(f"new_{model}") for model in G.MODELS))
    gold = stored_rows(spark, gold_path, GOLD_SCHEMA)
    old = [F.col(column).alias(f"old_{model}") for column, model in zip(LABEL_COLUMNS, G.MODELS, strict=True)]
    same = F.lit(True)
    for model in G.MODELS:
        same = same & F.col(f"old_{model}").eqNullSafe(F.col(f"new_{model}"))
    folder = run_dir(spark, "relabelled")
    (gold.join(labels, gold["id"] == labels["post_id"], "left")
     .select("author_id", "created_at", "id", *old, *(f"new_{model}" for model in G.MODELS), FILE, ROW)
     .where(~same).write.parquet(folder))
    changes = spark.read.parquet(folder)
    update_rows(spark, gold_path, changes, dict(zip(LABEL_COLUMNS, [f"new_{model}" for model in G.MODELS], strict=True)),
                GOLD_SCHEMA, ("event_date",))
    return changes.drop(FILE, ROW)


def reprocess_days(spark: SparkSession, archive_path: str, bronze_path: str, first_day: date, last_day: date) -> None:
    """Decode the archived messages of some days again and replace the bronze posts that came from them.

    Both tables are partitioned by ingest_date, the UTC day on which a message
    reached the bus; other days' folders are not touched. A day whose messages
    give no post keeps none.
    """
    archive = spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
    chosen = F.col("ingest_date").between(F.lit(first_day), F.lit(last_day))
    posts = ingest.accepted_posts(archive.where(chosen), keep=["ingest_date"])
    (posts.hint("rebalance", "ingest_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingest_date").parquet(bronze_path))
    decoded = posts.select("ingest_date").distinct()
    delete_rows(spark, bronze_path, lambda rows: rows.where(chosen).join(decoded, "ingest_date", "left_anti"),
                f"{_ddl(BRONZE_SCHEMA)}, ingest_date date", ("ingest_date",))


def _ddl(schema) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)


def erase_accounts(spark: SparkSession, tables: dict[str, str], accounts: list[str]) -> DataFrame:
    """Delete everything stored about some accounts; per table the rows removed and kept.

    ``tables`` gives the folders of archive, bronze, silver, gold, predictions,
    mentions and users. Ids compare exactly; a null matches no account. Posts of
    others that name an account stay. Streams that follow the tables go on. A
    post's predictions go before the post itself, so a run that was stopped half
    way is finished by the next.
    """
    theirs = F.col("author_id").isin(accounts)
    posts = (spark.read.schema(BRONZE_SCHEMA).parquet(tables["bronze"]).where(theirs & F.col("id").isNotNull())
             .select(F.col("id").alias("post_id")).distinct())
    erased = {
        "archive": (lambda rows: ingest.accepted_posts(rows, keep=[FILE, ROW]).where(theirs), ARCHIVE_SCHEMA, ("ingest_date",)),
        "predictions": (lambda rows: rows.join(posts, "post_id", "left_semi"), None, ()),
        "mentions": (lambda rows: rows.where(theirs | F.col("target_id").isin(accounts)), None, ()),
        "users": (lambda rows: rows.where(F.col("id").isin(accounts)), None, ()),
        "gold": (lambda rows: rows.where(theirs), GOLD_SCHEMA, ("event_date",)),
        "silver": (lambda rows: rows.where(theirs), SILVER_SCHEMA, ()),
        "bronze": (lambda rows: rows.where(theirs), BRONZE_SCHEMA, ()),
    }
    counts = []
    for name, (doomed, schema, partition_by) in erased.items():
        removed = delete_rows(spark, tables[name], doomed, schema, partition_by)
        counts.append((name, removed, stored_rows(spark, tables[name], schema).count()))
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")
