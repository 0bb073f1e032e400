"""Removes passages that occur more than once in a corpus, byte for byte.

Prefix-free parsing: a rolling hash picks a trigger inside every stretch of
text, by content alone, so equal passages are cut into equal phrases wherever
they stand. Starts that share a trigger form one phrase occurrence. Spark
counts the phrases with their surroundings: where the whole surroundings
repeat, all starts repeat, and where not even the core does, none can. Only
at the edges of repeated passages are single starts compared.

The phrase counts take the place of a sorted suffix array. Removal asks
whether a passage of fixed length occurs twice, not where it sorts, and
counting needs no global order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import free_shuffles, open_table
from postline.session import run_dir

#: Bytes of a passage that must occur twice to be removed.
LENGTH = 200
#: Bytes under the rolling hash, and hashes among which the least is the trigger.
ROLLING, STRETCH = 16, 128
#: Starts parsed at once; longer texts are parsed in pieces.
PIECE = 1 << 22
#: Rows that a task gathers before it hands them to Spark.
ROWS_AT_ONCE = 1 << 17

MULTIPLIER = 0x9E3779B97F4A7C15
#: A random 64-bit number for every byte value.
BYTE_HASHES = np.random.default_rng(1).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(maxsize=2)
def _powers(base: int, bits: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64, for 2 ** bits exponents."""
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Parse:
    """One piece of text with its rolling hashes and the hash of any longer substring."""

    def __init__(self, text: bytes, length: int) -> None:
        self.length, self.starts = length, len(text) - length + 1
        h, size = BYTE_HASHES[np.frombuffer(text, np.uint8)], 1
        while size < ROLLING:
            h, size = h[:-size] * np.uint64(pow(MULTIPLIER, size, 2**64)) + h[size:], size * 2
        self.rolling = h = _mix(h)
        bits = len(h).bit_length()
        self.inverse = _powers(pow(MULTIPLIER, -1, 2**64), bits)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * _powers(MULTIPLIER, bits)[:len(h)])])

    def substrings(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings from start to end, each of at least ROLLING bytes."""
        return _mix((self.sums[end - ROLLING + 1] - self.sums[start]) * self.inverse[start])

    def phrases(self) -> dict[str, np.ndarray]:
        """Runs of starts (first to last) whose next STRETCH hashes have the same least one.

        core: hash of what every passage with this trigger contains; around: hash
        of all that the passages of this run cover, with the trigger's place.
        """
        low = (self.rolling & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(self.rolling), dtype=np.uint64)
        size = 1
        while size < STRETCH:
            low, size = np.minimum(low[:-size], low[size:]), size * 2
        trigger = (low[:self.starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(trigger)) + 1])
        last = np.concatenate([first[1:] - 1, [self.starts - 1]])
        at = trigger[first]
        around = self.substrings(first, last + self.length) + (at - first).astype(np.uint64) * np.uint64(MULTIPLIER)
        return {"core": self.substrings(at, at + self.length - STRETCH + 1).view(np.int64), "around": around.view(np.int64),
                "first": first, "last": last}


def _over_texts(df: DataFrame, find: Callable[[bytes, object], Iterator[dict[str, np.ndarray]]], ddl: str,
                fields: list[tuple[str, pa.DataType]]) -> DataFrame:
    """Rows that ``find`` makes of each text, under the text's key. df: doc, version, text, and optional runs."""
    schema = pa.schema([("doc", pa.int64()), ("version", pa.int32()), *fields])

    def table(parts: list[tuple[int, int, dict[str, np.ndarray]]]) -> pa.RecordBatch:
        sizes = [len(found[fields[0][0]]) for _, _, found in parts]
        columns = [np.repeat([key for key, _, _ in parts], sizes), np.repeat([version for _, version, _ in parts], sizes),
                   *(np.concatenate([found[name] for _, _, found in parts]) for name, _ in fields)]
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, rows = [], 0
        for batch in batches:
            extra = batch.column("runs").to_pylist() if "runs" in batch.schema.names else [None] * len(batch)
            for key, version, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc", "version", "text")), extra,
                                                strict=True):
                for found in find(text, runs):
                    parts.append((key, version, found))
                    rows += len(found[fields[0][0]])
                    if rows >= ROWS_AT_ONCE:
                        yield table(parts)
                        parts, rows = [], 0
        if parts:
            yield table(parts)
    return df.mapInArrow(run, f"doc long, version int, {ddl}")


def phrase_rows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The phrase occurrences of all texts: doc, version, core, around, first, last."""
    def find(text: bytes, _: object) -> Iterator[dict[str, np.ndarray]]:
        for offset in range(0, len(text) - length + 1, PIECE):
            found = Parse(text[offset:offset + PIECE + length - 1], length).phrases()
            yield found | {"first": found["first"] + offset, "last": found["last"] + offset}
    return _over_texts(docs, find, "core long, around long, first long, last long",
                       [(name, pa.int64()) for name in ("core", "around", "first", "last")])


def start_rows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The passages that begin in the given runs: doc, version, start, passage (a hash).

    docs has the column runs. A run known to repeat as a whole only serves as
    evidence: each of its passages comes once per text, with start -1.
    """
    def find(text: bytes, runs: list[dict]) -> Iterator[dict[str, np.ndarray]]:
        first, last, whole = (np.array([r[c] for r in runs]) for c in ("first", "last", "whole"))
        for offset in range(0, len(text) - length + 1, PIECE):
            low, high = np.maximum(first, offset), np.minimum(last, offset + PIECE - 1)
            sizes = np.maximum(high - low + 1, 0)
            if not sizes.any():
                continue
            begin = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum()) - offset
            passages = Parse(text[offset:offset + PIECE + length - 1], length).substrings(begin, begin + length).view(np.int64)
            known = np.repeat(whole, sizes)
            evidence = np.unique(passages[known])
            yield {"start": np.concatenate([np.full(len(evidence), -1), begin[~known] + offset]),
                   "passage": np.concatenate([evidence, passages[~known]])}
    return _over_texts(docs, find, "start long, passage long", [("start", pa.int64()), ("passage", pa.int64())])


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's spans and cut them out."""
    rows = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
        merged: list[dict] = []
        for span in sorted(found or (), key=lambda s: s["start"]):
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(dict(span))
        edges = [0, *(edge for span in merged for edge in (span["start"], span["end"])), len(text)]
        kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
        rows.append({"kept": kept, "removed": merged})
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("removed", pa.list_(span))]))


def remove_repeats(df: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """Add ``kept``, the UTF-8 bytes that remain, and ``removed``, the spans (start, end) cut out of each text.

    A byte goes if it lies in a passage of ``length`` bytes (at least 144)
    that also starts anywhere else, in the same text or another. Passages are
    judged on the input and never cross texts. All copies are cut, none is
    kept. Null texts count as empty; shorter texts stay whole. Repeated rows
    are copies of each other; rows that share an id but not a text are told
    apart. Other columns are kept, except those named kept or removed.
    Intermediate tables go to the shared folder.
    """
    spark = df.sparkSession
    folder = run_dir(spark, "repeated-text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    content = F.coalesce(F.col(text), F.lit("")).cast("binary")
    key = [F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("doc"), F.hash(content).alias("version")]
    docs = df.select(*key, content.alias("text"))

    counted = phrase_rows(docs, length).groupBy("core", "around").agg(F.count(F.lit(1)).alias("n"), F.min("doc").alias("doc"))
    counted = stored(counted, "phrases")
    cores = counted.groupBy("core").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("forms")).where("total > 1")
    repeated = stored(counted.join(cores, "core").select(
        "core", "around", (F.col("n") > 1).alias("whole"),
        F.when(F.col("forms") > 1, F.col("doc")).alias("compare_in")), "repeated")
    free_shuffles(spark)

    runs = stored(phrase_rows(docs, length).join(repeated, ["core", "around"]).select(
        "doc", "version", "first", "last", "whole", (F.col("compare_in") == F.col("doc")).alias("compare")), "runs")
    free_shuffles(spark)

    edges = (runs.where("compare").groupBy("doc", "version")
             .agg(F.collect_set(F.struct("first", "last", "whole")).alias("runs")))
    starts = stored(start_rows(docs.join(edges, ["doc", "version"]), length), "starts")
    free_shuffles(spark)
    twice = stored(starts.groupBy("passage").agg(F.count(F.lit(1)).alias("n"), F.min("start").alias("least"))
                   .where("n > 1 or least < 0").select("passage"), "twice")
    free_shuffles(spark)
    found = (starts.where("start >= 0").join(twice, "passage")
             .select("doc", "version", F.col("start").alias("first"), F.col("start").alias("last")))
    spans = stored(runs.where("whole").select("doc", "version", "first", "last").unionByName(found)
                   .groupBy("doc", "version").agg(F.collect_set(F.struct(
                       F.col("first").alias("start"), (F.col("last") + length).alias("end"))).alias("_spans")), "spans")
    free_shuffles(spark)

    columns = [c for c in df.columns if c.lower() not in ("kept", "removed")]
    keyed = df.select(*columns, *(k.alias(f"_{name}") for k, name in zip(key, ("doc", "version"), strict=True)),
                      content.alias("_bytes"))
    joined = keyed.join(spans.withColumnsRenamed({"doc": "_doc", "version": "_version"}), ["_doc", "_version"], "left")
    cut = F.arrow_udf(_cut, "struct<kept:binary,removed:array<struct<start:long,end:long>>>")("_bytes", "_spans")
    return joined.withColumn("_cut", cut).select(*columns, "_cut.kept", "_cut.removed")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size, what was removed as repeated, and a digest of what remains."""
    docs = remove_repeats(open_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return docs.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                       F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
