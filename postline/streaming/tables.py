"""Catalog tables for the three layers, with an explicit reset.

Creating is idempotent (IF NOT EXISTS) and never touches data. Resetting is
a separate call: it drops the tables and deletes their data and stream
checkpoints, but only folders that this LayerTables object created itself
in the current run; anything that existed before is left alone. A table
name that already belongs to another root is refused, never reused.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from postline.schemas import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_SCHEMA
from postline.streaming.layer_streams import LayerPaths

LAYERS = {"bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA, "gold": GOLD_SCHEMA}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class LayerTables:
    def __init__(self, spark: SparkSession, root: str, database_prefix: str = ""):
        self.spark = spark
        self.paths = LayerPaths(root)
        self.prefix = database_prefix
        self._made: set[str] = set()

    def table_name(self, layer: str) -> str:
        return f"{self.prefix}{layer}.posts"

    def folders(self, layer: str) -> list[str]:
        return [self.paths.table(layer), self.paths.checkpoint(layer)]

    def _mkdir(self, path: str) -> None:
        p, fs = _fs(self.spark, path)
        if not fs.exists(p):
            fs.mkdirs(p)
            self._made.add(path)

    def _table_folder(self, layer: str) -> str | None:
        """Where the catalog table of this name keeps its data; None if there is no such table."""
        name = self.table_name(layer)
        if not self.spark.catalog.tableExists(name):
            return None
        return self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]

    def _require_own_tables(self) -> None:
        for layer in LAYERS:
            found = self._table_folder(layer)
            if found is not None:
                p, fs = _fs(self.spark, self.paths.table(layer))
                theirs, _ = _fs(self.spark, found)
                if fs.makeQualified(theirs).toString() != fs.makeQualified(p).toString():
                    raise ValueError(f"{self.table_name(layer)} belongs to {found}; choose another database prefix")

    def create(self) -> None:
        """Create the databases, folders and external Parquet tables if missing.

        Raises ValueError, and changes nothing, if a table of that name lies
        under another root.
        """
        self._require_own_tables()
        for layer, schema in LAYERS.items():
            for folder in self.folders(layer):
                self._mkdir(folder)
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}`")
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table_name(layer)} ({cols}) "
                           f"USING parquet LOCATION '{self.paths.table(layer)}'")

    def row_count(self, layer: str) -> int:
        self.spark.catalog.refreshTable(self.table_name(layer))
        return self.spark.table(self.table_name(layer)).count()

    def checkpoint_exists(self, layer: str) -> bool:
        p, fs = _fs(self.spark, self.paths.checkpoint(layer))
        return bool(fs.exists(p)) and len(fs.listStatus(p)) > 0

    def reset(self) -> None:
        """Drop the tables, delete their data and checkpoints, recreate them empty.

        Only folders made by this object in this run are deleted; a reset
        asked to remove anything else raises instead, and so does one whose
        table names have come to belong to another root.
        """
        self._require_own_tables()
        for layer in LAYERS:
            for folder in self.folders(layer):
                if folder not in self._made:
                    raise PermissionError(f"{folder} was not created by this run; not deleting it")
        for layer in LAYERS:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.table_name(layer)}")
            for folder in self.folders(layer):
                p, fs = _fs(self.spark, folder)
                fs.delete(p, True)
                self._made.discard(folder)
        self.create()
