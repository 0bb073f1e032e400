"""Pluggable text models run on the executors.

A model is any loader returning a function from a batch of texts (a pandas
Series) to a batch of labels. It is loaded once per task and called on
Arrow batches, so a real translator or transformer classifier can replace
the dictionary or lexicon without changing the pipeline. Null text stays
null and is never sent to the model; every other text is sent whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

Loader = Callable[[], Callable[[pd.Series], pd.Series]]


def text_model_udf(loader: Loader):
    """An iterator pandas UDF: load the model once, then label each batch."""

    @F.pandas_udf(StringType())
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = loader()
        for texts in batches:
            mask = texts.notna()
            out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
            if mask.any():
                sent = texts[mask].astype(str)
                out[mask] = list(model(sent.reset_index(drop=True)))
            yield out

    return apply


def apply_text_model(df: DataFrame, loader: Loader, out: str, text_col: str = "text_en") -> DataFrame:
    """Add ``out`` with the model's label for ``text_col``; works on streams too."""
    return df.withColumn(out, text_model_udf(loader)(F.col(text_col)))
