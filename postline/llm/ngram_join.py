"""Groups documents whose sets of word shingles are nearly equal (exact Jaccard join).

Equal sets are one class and compared once. Each class keeps the prefix of its
shingles, rarest first, that any similar set must share. Pairs that meet on
a prefix shingle pass a length, a positional and a suffix filter before their
full sets are compared.

Only small groups are expanded into pairs. The members of a large group are
compared with one of them, the pivot, which links those near it. Two similar
members that are not both near the pivot share part of what sets them apart
from it, so the group is split by these differences, rarest first, and its
parts are treated alike until none is large. No link is lost on the way.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import free_name, free_shuffles, open_table, per_value
from postline.operators.graph import connected
from postline.session import run_dir

#: Words in a shingle.
SHINGLE = 3
#: Percent of the union that two documents must share.
LEAST_PERCENT = 90
#: Cells of the table that estimates how often a shingle occurs. Unrelated shingles share cells; with too few cells their
#: number hides the common ones, which then make large groups of texts that are not alike.
FREQUENCY_CELLS = 1 << 24
#: Cells that travel in one row while the tasks' counts are added up.
CELLS_IN_ROW = 1 << 18
#: Frequencies are kept as levels; so many double them.
LEVELS = 8
#: Parts of the hash range compared by the suffix filter.
SUFFIX_PARTS = 64
#: Members of a group up to which it is expanded into pairs; larger groups are split. Groups that come from a split hold
#: texts with the same differences, of which few pairs pass the filters, so they may be larger.
SMALL_GROUP = 32
SMALL_PART = 128
CACHE_SIZE = 1 << 18


class Shingler(dict):
    """Hashes of words; a missing word is hashed on first use."""

    def __init__(self, size: int = SHINGLE) -> None:
        super().__init__()
        self.size = size

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def shingles(self, text: bytes | None) -> np.ndarray:
        """The sorted 64-bit hashes of a text's distinct shingles.

        Letters A-Z count as lower case; words end at ASCII white space. A text
        of fewer words than a shingle is one shingle, a text without words has none.
        """
        words = text.lower().split() if text else []
        if len(self) > CACHE_SIZE:
            self.clear()
        h = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(h))
        mixed = np.full(len(h) - size + 1 if size else 0, size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ h[k:len(h) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
        return np.unique(mixed)


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(FREQUENCY_CELLS)).astype(np.int64)


def shingle_frequencies(texts: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall into each of FREQUENCY_CELLS cells, as levels. texts: one binary column."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, hasher = np.zeros(FREQUENCY_CELLS, np.uint8), Shingler(size)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                cells = _cells(hasher.shingles(text))
                before = total[cells]
                total[cells] = before + (before < 255)
        for part, cells in enumerate(total.reshape(-1, CELLS_IN_ROW)):
            if cells.any():
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([zlib.compress(cells, 1)])], ["part", "cells"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total.setdefault(part, np.zeros(CELLS_IN_ROW, np.int64))[:] += np.frombuffer(zlib.decompress(cells), np.uint8)
        for part, cells in total.items():
            levels = np.minimum(np.log2(cells + 1) * LEVELS, 255).astype(np.uint8)
            yield pa.record_batch([pa.array([part], pa.int32()), pa.array([levels.tobytes()])], ["part", "cells"])
    rows = texts.mapInArrow(tally, "part int, cells binary").repartition("part").mapInArrow(add_up, "part int, cells binary").toArrow()
    levels = np.zeros((FREQUENCY_CELLS // CELLS_IN_ROW, CELLS_IN_ROW), np.uint8)
    for part, cells in zip(*(c.to_pylist() for c in rows.columns), strict=True):
        levels[part] = np.frombuffer(cells, np.uint8)
    return levels.reshape(-1)


SUMMARY = pa.struct([("n", pa.int64()), ("set_id", pa.binary()), ("typical", pa.float64()),
                     ("prefix", pa.list_(pa.int64())), ("parts", pa.list_(pa.int32()))])
SUMMARY_DDL = "struct<n:long,set_id:binary,typical:double,prefix:array<long>,parts:array<int>>"
COMPARED = pa.struct([("linked", pa.bool_()), ("apart", pa.int64()), ("rest", pa.list_(pa.int64()))])


def summarise(text: Column, frequencies: np.ndarray, least_percent: int, size: int) -> Column:
    """Of each text's shingle set: size, identity, how common its rarest shingles are, rare-first prefix, and how many
    hashes fall into each part of the hash range."""
    def prepare():
        hasher = Shingler(size)

        def one(text: bytes | None) -> dict:
            found = hasher.shingles(text)
            n = len(found)
            length = n - -(-least_percent * n // 100) + 1 if n else 0
            rare_first = found[np.lexsort((found, frequencies[_cells(found)]))][:length]
            return {"n": n, "set_id": xxhash.xxh3_128_digest(found.tobytes()), "prefix": rare_first.view(np.int64),
                    "typical": float(frequencies[_cells(rare_first)].mean()) if n else 0.0,
                    "parts": np.bincount((found >> np.uint64(58)).astype(np.int64), minlength=SUFFIX_PARTS)}
        return lambda texts: pa.array(map(one, texts), SUMMARY)
    return per_value(prepare, SUMMARY_DDL)(text.cast("binary"))


def _compare(least_percent: int, size: int, frequencies: np.ndarray | None = None) -> Callable[..., Column]:
    """A column function of (text, other, crowd): whether two texts are similar enough, and, given frequencies, the
    part of the difference of their sets that any text similar to the first must meet.

    A similar text can lack only so many shingles of the difference, so one more than that is kept. Shingles that few
    of the ``crowd`` of texts compared with ``other`` have in their differences come first, in one order for them all.
    """
    def run(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher, last, other = Shingler(size), None, None

        def one(text: bytes, with_text: bytes, crowd: int) -> dict:
            nonlocal last, other
            if with_text != last:  # the joined rows come in runs of the same text
                last, other = with_text, hasher.shingles(with_text)
            found = hasher.shingles(text)
            difference = np.setxor1d(found, other, assume_unique=True)
            total = len(found) + len(other)
            answer = {"linked": len(difference) * (100 + least_percent) <= total * (100 - least_percent),
                      "apart": len(difference), "rest": None}
            if frequencies is not None:
                often = np.exp2(frequencies[_cells(difference)] / LEVELS) - 1
                often = np.where(np.isin(difference, other, assume_unique=True), np.maximum(crowd - often, 0), often)
                length = len(found) * (100 - least_percent) // least_percent + 1
                answer["rest"] = difference[np.lexsort((difference, often))][:length].view(np.int64)
            return answer
        for texts, others, crowds in batches:
            yield pa.array(map(one, texts.to_pylist(), others.to_pylist(), crowds.to_pylist()), COMPARED)
    return F.arrow_udf(run, "struct<linked:boolean,apart:long,rest:array<long>>")


def _close(pairs: DataFrame, classes: DataFrame, least_percent: int) -> DataFrame:
    """The suffix filter: pairs (a, b) whose sets could share enough, judged by the parts of the hash range."""
    def side(name: str) -> DataFrame:
        return classes.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"), F.col("parts").alias(f"parts_{name}"))
    most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(most.cast("long") * (100 + least_percent) >= (F.col("n_a") + F.col("n_b")) * least_percent)
            .select("a", "b"))


def _open_groups(members: DataFrame, least_percent: int, small: int) -> DataFrame:
    """The members that may have an unknown link inside their group, with the group's size and, if not small, its pivot.

    members: group, key, n, typical, apart (size of the set that was split, its difference from the last pivot), at
    (shingles before the group's own in that set's order) and linked (all linked members of a group are known to be
    connected). A pair need only be found in the group of its first common shingle, where everything before it
    differs; this bounds ``at``.
    """
    groups = members.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min("at").alias("first_at"), F.min("apart").alias("least_apart"),
                                          F.min("linked").alias("settled")).where("size > 1 and not settled")
    met = members.join(groups, "group").where(
        F.greatest(F.col("at") + F.col("first_at"), 2 * F.col("at") - F.col("apart") + F.col("least_apart")) * least_percent
        <= F.col("n") * (100 - least_percent)).drop("first_at", "least_apart", "settled")
    pivots = met.where(F.col("size") > small).groupBy("group").agg(F.max(F.struct("typical", "key")).alias("pivot"))
    return met.join(pivots.select("group", F.col("pivot.key").alias("pivot")), "group", "left")


def _pairs(members: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (a, b) of small groups that pass the length and the positional filter."""
    small = members.where(F.col("pivot").isNull())
    x, y = (small.select("group", F.struct("key", "n", "at", "apart", "linked").alias(side)) for side in ("x", "y"))
    n, m = F.col("x.n"), F.col("y.n")

    def alone(x: str, y: str) -> Column:
        """Whether the shingles before the common one are no more than x may have without y."""
        return ((2 * F.col(f"{x}.at") - F.col(f"{x}.apart") + F.col(f"{y}.apart")) * (100 + least_percent)
                <= (n + m) * (100 - least_percent))
    return (x.join(y, "group").where("x.key < y.key and not (x.linked and y.linked)")
            .where((F.least(n, m) * 100 >= F.greatest(n, m) * least_percent)
                   & alone("x", "y") & alone("y", "x"))
            .select(F.col("x.key").alias("a"), F.col("y.key").alias("b")).distinct())


def _grouped(rows: DataFrame, folder: str, least_percent: int, shingle_words: int) -> DataFrame:
    """One row per input row: id, doc, n, and the group's first row (no_doc, doc, id), by smallest doc, then id.

    rows: id, doc, text; rows of one id have the same text. Rows without shingles have no first row.
    """
    spark = rows.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def drop(*names: str) -> None:
        """Delete tables stored here that no later step reads, and the shuffle files of finished steps."""
        for name in names:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        free_shuffles(spark)

    frequencies = shingle_frequencies(rows.select(F.col("text").cast("binary")), shingle_words)
    summaries = stored(rows.select("id", "doc", summarise(F.col("text"), frequencies, least_percent, shingle_words).alias("s"))
                       .select("id", "doc", "s.*"), "summaries")
    prefixes = stored(summaries.where("n > 0").groupBy("set_id").agg(
        F.min(F.struct(F.col("doc").isNull().alias("no_doc"), "doc", "id")).alias("first"),
        *(F.first(name).alias(name) for name in ("n", "typical", "prefix", "parts")))
        .withColumn("key", F.monotonically_increasing_id()), "prefixes")
    docs = stored(summaries.select("id", "doc", "n", "set_id"), "docs")
    drop("summaries")
    entries = prefixes.select("key", F.posexplode("prefix").alias("at", "group"))
    repeated = entries.groupBy("group").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(entries.join(repeated, "group", "left_semi"), "shared")
    classes = stored(prefixes.drop("prefix"), "classes")
    drop("prefixes")
    members = stored(_open_groups(
        shared.join(classes.select("key", "n", "typical", F.col("n").alias("apart"), F.lit(False).alias("linked")), "key"),
        least_percent, SMALL_GROUP), "members-0")
    drop("shared")

    def texts_of(keys: DataFrame) -> DataFrame:
        """One text for each key."""
        wanted = stored(classes.join(keys, "key", "left_semi").select("key", "first.id", F.col("first.doc").alias("_doc")), "wanted")
        # the hashes are few enough to be sent to every task, so that texts nobody asks for are not shuffled
        some = rows.join(wanted.select(F.xxhash64("id").alias("_hash")), F.xxhash64(rows["id"]) == F.col("_hash"), "left_semi")
        return (some.join(wanted, (some["id"] == wanted["id"]) & some["doc"].eqNullSafe(wanted["_doc"]))
                .select("key", F.col("text").cast("binary").alias("text")).dropDuplicates(["key"]))

    def compared(pairs: DataFrame, frequencies: np.ndarray | None = None) -> DataFrame:
        """The pairs (a, b, crowd) with the outcome of their comparison."""
        outcome = _compare(least_percent, shingle_words, frequencies)("text", "other", "crowd")
        return (pairs.join(texts.withColumnRenamed("key", "a"), "a")
                .join(texts.select(F.col("key").alias("b"), F.col("text").alias("other")), "b")
                .select("a", "b", outcome.alias("found")).select("a", "b", "found.*"))

    links, verified, texts = [], None, None
    for level in count(1):
        pairs = _pairs(members, least_percent)
        if verified is not None:
            pairs = pairs.join(verified, ["a", "b"], "left_anti")
        pairs = stored(_close(pairs, classes, least_percent), f"pairs-{level}")
        verified = pairs if verified is None else verified.unionByName(pairs)
        large = members.where("pivot is not null")
        if texts is None:  # later rounds only compare members of these large groups
            texts = stored(texts_of(pairs.select(F.explode(F.array("a", "b")).alias("key")).unionByName(large.select("key"))), "texts")
            free_shuffles(spark)
        links.append(stored(compared(pairs.withColumn("crowd", F.lit(0))).where("linked").select("a", "b"), f"links-{level}"))
        if large.isEmpty():
            break
        crowds = large.groupBy("pivot").agg(F.max("size").alias("crowd"))
        around = stored(compared(large.where("key != pivot").select(F.col("key").alias("a"), F.col("pivot").alias("b")).distinct()
                                 .join(crowds.withColumnRenamed("pivot", "b"), "b"), frequencies), f"around-{level}")
        links.append(around.where("linked").select("a", "b"))
        split = (around.select(F.col("a").alias("key"), "b", "linked", "apart", F.posexplode("rest").alias("at", "shingle"))
                 .join(classes.select("key", "n", "typical"), "key")
                 .select("key", "n", "typical", "apart", "linked", "at", F.xxhash64("b", "shingle").alias("group")))
        members = stored(_open_groups(split, least_percent, SMALL_PART), f"members-{level}")
        free_shuffles(spark)

    joined = connected(reduce(DataFrame.unionByName, links)).withColumnRenamed("id", "key")
    by_class = stored(classes.select("key", "set_id", "first").join(joined, "key", "left")
                      .select("set_id", "first", F.coalesce("component", "key").alias("component")), "components")
    drop("classes", "wanted", "texts", *(f"{name}-{n}" for n in range(level + 1) for name in ("members", "pairs", "links", "around")))
    first = by_class.groupBy("component").agg(F.min("first").alias("first"))
    return docs.join(
        by_class.drop("first").join(first, "component"), "set_id", "left").select("id", "doc", "n", "first")


def _keyed(df: DataFrame, folder: str, key: str) -> DataFrame:
    """The rows with a key of their own; stored, so that every later read sees the same keys."""
    df.withColumn(key, F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    return df.sparkSession.read.parquet(f"{folder}/rows")


def similar_groups(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   least_percent: int = LEAST_PERCENT, shingle_words: int = SHINGLE) -> DataFrame:
    """One row per input row: doc_id, n_shingles, and component_id, the smallest id reachable over similar texts.

    Null, empty and blank texts have no shingles and form components of their
    own. Every row counts by itself, so ids may repeat or be null; a component
    whose ids are all null has a null component_id. Intermediate tables go to
    the shared folder.
    """
    rows = df.select(F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary"))).alias("id"),
                     F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    grouped = _grouped(rows, run_dir(df.sparkSession, "similar-groups"), least_percent, shingle_words)
    return grouped.select(F.col("doc").alias(doc_id), F.col("n").alias("n_shingles"),
                          F.when(F.col("n") > 0, F.col("first.doc")).otherwise(F.col("doc")).alias("component_id"))


def keep_one_of_each(df: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     least_percent: int = LEAST_PERCENT, shingle_words: int = SHINGLE) -> DataFrame:
    """Of each group of similar texts exactly one row, one with the smallest id; rows without words all stay."""
    folder = run_dir(df.sparkSession, "one-of-each")
    key = free_name(df, "row")
    rows = _keyed(df, folder, key)
    grouped = _grouped(rows.select(F.col(key).alias("id"), F.col(doc_id).cast("long").alias("doc"),
                                   F.col(text).alias("text")), folder, least_percent, shingle_words)
    # stored, so that Spark knows how few they are and need not shuffle the texts
    grouped.where("first.id != id").select(F.col("id").alias(key)).write.parquet(f"{folder}/surplus")
    return rows.join(df.sparkSession.read.parquet(f"{folder}/surplus"), key, "left_anti").select(df.columns)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the group of near copies it belongs to."""
    return similar_groups(open_table(spark, data_dir, "documents"))
