"""The bronze, silver and gold layers of one data folder as lazy DataFrames.

Batch jobs derive every layer from the landed bus table, so a query always
covers all messages. The streaming pipeline (postline.streaming) produces
the same rows incrementally; given the ``root`` it keeps them under, jobs read
the stored layers instead, and their filters and columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postline.operators import gold as G
from postline.operators import ingest
from postline.operators.lexicon import classify
from postline.operators.translate import translate
from postline.schemas import (BRONZE_COLUMNS, BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_KEY, GOLD_SCHEMA, LABEL_COLUMNS, SILVER_COLUMNS,
                              SILVER_SCHEMA)
from postline.session import use_utc
from postline.sources.tables import read_messages, read_table
from postline.streaming.layer_streams import LayerPaths, read_layer


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None):
        use_utc(spark)
        self.stored = LayerPaths(root) if root else None
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def messages(self) -> DataFrame:
        return read_messages(self.spark, self.data_dir)

    def bronze(self, keep: list[str] | None = None) -> DataFrame:
        """Accepted posts, one row per accepted message. ``keep`` names bus columns, which stored bronze lacks."""
        if self.stored and not keep:
            return read_layer(self.spark, self.stored.bronze, BRONZE_SCHEMA)
        return ingest.accepted_posts(self.messages(), keep)

    def silver(self) -> DataFrame:
        """Bronze plus text_en from the word map."""
        if self.stored:
            return read_layer(self.spark, self.stored.silver, SILVER_SCHEMA).select(*SILVER_COLUMNS)
        return translate(self.bronze(), self.table("word_map"))

    def gold_enriched(self, columns: list[str] | None = None) -> DataFrame:
        """Gold labelled by the lexicon: one row per key, first id wins.

        ``columns`` (bronze columns) limits what the deduplication carries;
        lang and text are always kept for translation.
        """
        if self.stored:
            return self._stored_gold(columns)
        bronze = self._only(self.bronze(), columns, ["lang", "text"])
        first = G.first_per_key(bronze)
        silver = translate(first, self.table("word_map"))
        labelled = classify(silver, self.table("label_lexicon"))
        return labelled.select(*[c for c in GOLD_COLUMNS if c in labelled.columns])

    def gold(self, columns: list[str] | None = None) -> DataFrame:
        """Gold labelled by the latest model scoring run of each post.

        ``columns`` (bronze columns) limits what the deduplication shuffles:
        the keys and id are always kept, the labels always added.
        """
        if self.stored:
            return self._stored_gold(columns)
        bronze = self._only(self.bronze(), columns, [])
        return G.load_predictions(G.first_per_key(bronze), self.table("model_outputs"))

    def _stored_gold(self, columns: list[str] | None) -> DataFrame:
        """Gold as it was loaded, by either kind of label."""
        gold = read_layer(self.spark, self.stored.gold, GOLD_SCHEMA)
        wanted = {*GOLD_COLUMNS} if columns is None else {*GOLD_KEY, "id", *LABEL_COLUMNS, "text_en", *columns}
        return gold.select(*[c for c in GOLD_COLUMNS if c in wanted])

    @staticmethod
    def _only(bronze: DataFrame, columns, always) -> DataFrame:
        if columns is None:
            return bronze
        wanted = GOLD_KEY + ["id"] + list(always) + [c for c in columns if c in BRONZE_COLUMNS]
        return bronze.select(*dict.fromkeys(wanted))
