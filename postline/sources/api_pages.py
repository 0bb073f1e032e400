"""Landed API responses: pages of the form {"data": [record, ...], "errors": [...]}.

Lookup services answer in pages; once landed (as JSON lines or as a text
column of a table) each page becomes one row per record of its ``data``
list. Pages without data, or with only errors, give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def page_schema(record_schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField("data", T.ArrayType(record_schema), True)])


def response_records(response: Column, record_schema: T.StructType) -> Column:
    """The records of one response text, as an array (null when there are none)."""
    return F.from_json(response, page_schema(record_schema))["data"]


def explode_records(pages: DataFrame, response_col: str, record_schema: T.StructType,
                    keep: list[str] | None = None) -> DataFrame:
    """One row per record of each page's data list, with the page columns in ``keep``."""
    keep = list(keep or [])
    rows = pages.select(*keep, F.explode(response_records(F.col(response_col), record_schema)).alias("_r"))
    return rows.select(*keep, *[F.col(f"_r.{f.name}").alias(f.name) for f in record_schema.fields])


def read_api_pages(spark: SparkSession, path: str, record_schema: T.StructType) -> DataFrame:
    """Records of JSON-lines page files (one page per line) under ``path``."""
    pages = spark.read.schema(page_schema(record_schema)).json(path)
    return pages.select(F.inline("data"))
