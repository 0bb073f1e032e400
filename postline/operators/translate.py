"""Word-for-word translation into English (the silver text_en column).

English text passes through. Any other text is lower-cased, split into
maximal runs of Unicode letters, each run is replaced by its dictionary
word for the post's language when there is one, and the runs are joined by
single spaces. The result depends only on (lang, text), never on other rows,
so it is the same however a stream is cut into batches.

A dictionary within the size bound travels inside the plan as a constant
hash table per language (postline.functions.lookup): no join, no shuffle,
one probe per token. A larger dictionary is joined token by token instead,
over the distinct (lang, text) pairs only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.functions.lookup import HashedTable, TooLarge
from postline.functions.text import letter_tokens

# Dictionary entries that may travel inside the plan.
MAX_INLINE_WORDS = 200_000


def dictionary(word_map: DataFrame, max_words: int = MAX_INLINE_WORDS) -> HashedTable:
    """Per-language hash tables from (lang, word, word_en) rows (first word_en per word)."""
    return HashedTable.from_frame(word_map, "lang", "word", ["word_en"], "string", max_words,
                                  lambda rows: min(r["word_en"] for r in rows))


def translated(text: Column, lang: Column, table: HashedTable) -> Column:
    mapped = F.transform(letter_tokens(text), lambda t: F.coalesce(table.lookup(lang, t), t))
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(lang == F.lit("en"), text)
            .otherwise(F.array_join(mapped, " ")))


def translate(posts: DataFrame, word_map: DataFrame, out: str = "text_en",
              max_inline_words: int = MAX_INLINE_WORDS) -> DataFrame:
    """Add ``out`` with the English text of each post (columns lang, text)."""
    try:
        table = dictionary(word_map, max_inline_words)
    except TooLarge:
        return _translate_by_join(posts, word_map, out)
    return posts.withColumn(out, translated(F.col("text"), F.col("lang"), table))


def _translate_by_join(posts: DataFrame, word_map: DataFrame, out: str) -> DataFrame:
    """Token-level join for dictionaries too large to ship in the plan.

    Only distinct (lang, text) pairs are tokenised and joined, then the
    result is joined back to the posts.
    """
    texts = (posts.where(F.col("text").isNotNull() & ~F.coalesce(F.col("lang") == "en", F.lit(False)))
             .select("lang", "text").dropDuplicates())
    tokens = texts.select("lang", "text", F.posexplode_outer(letter_tokens(F.col("text"))).alias("pos", "word"))
    words = word_map.groupBy("lang", "word").agg(F.min("word_en").alias("word_en"))
    mapped = (tokens.join(words, on=["lang", "word"], how="left")
              .withColumn("w", F.coalesce("word_en", "word")))
    agg = (mapped.groupBy(F.col("lang").alias("_lang"), F.col("text").alias("_text"))
           .agg(F.array_join(
               F.transform(F.array_sort(F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "w")))),
                           lambda s: s["w"]), " ").alias("_joined")))
    cond = [F.col("lang").eqNullSafe(F.col("_lang")), F.col("text") == F.col("_text")]
    joined = posts.join(agg, on=cond, how="left")
    result = (F.when(F.col("text").isNull(), F.lit(None).cast("string"))
              .when(F.col("lang") == F.lit("en"), F.col("text"))
              .otherwise(F.coalesce(F.col("_joined"), F.lit(""))))
    return joined.select(*posts.columns, result.alias(out))
