"""Compresses vectors to four bytes: one codebook entry for each quarter of the vector.

The nearest entry is found by grid cells. All points of a coarse cell share
the few entries that can be nearest anywhere in it: those whose least distance
to the cell does not exceed the smallest of all greatest distances. They are
worked out once per cell and remembered; each point is then compared exactly
with its cell's entries alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.llm.columns import open_table
from postline.session import run_dir

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Larger scaled components count as this one, so that squared distances fit a long.
LARGEST = 1 << 26
#: Width of a cell, as a share of the typical distance from an entry to the nearest other one.
CELL_SHARE = 0.1
#: Cells after which a task forgets what it has worked out.
CELLS_KEPT = 1 << 17
#: Cells and points worked on together.
BLOCK = 256


def scaled(vector: Column) -> Column:
    """The components as integers: 1024 times the value, rounded down."""
    return F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * SCALE))).cast("int"))


class Cells:
    """Finds the nearest entry of one part's codebook. entries: a row of integers for each."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries.astype(np.int64)
        apart = ((self.entries[:, None] - self.entries[None]) ** 2).sum(-1).astype(float)
        apart[apart == 0] = np.inf
        nearest = apart.min(0)
        typical = np.median(np.sqrt(nearest[np.isfinite(nearest)])) if np.isfinite(nearest).any() else 1.0
        self.width = max(1, int(typical * CELL_SHARE))
        self.known: dict[bytes, np.ndarray] = {}

    def _learn(self, cells: list[bytes]) -> None:
        """Remember which entries can be nearest somewhere in each cell."""
        for start in range(0, len(cells), BLOCK):
            block = cells[start:start + BLOCK]
            low = np.frombuffer(b"".join(block), np.int64).reshape(len(block), 1, -1) * self.width
            below, above = self.entries - low, low + (self.width - 1) - self.entries
            least = (np.maximum(np.maximum(-below, -above), 0) ** 2).sum(-1)
            most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(-1)
            for cell, near in zip(block, least <= most.min(1, keepdims=True), strict=True):
                self.known[cell] = np.flatnonzero(near)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point the nearest entry, the lower one of equals, and its squared distance."""
        if len(self.known) > CELLS_KEPT:
            self.known.clear()
        width = points.shape[1] * 8
        raw = np.ascontiguousarray(points // self.width).tobytes()
        cells = [raw[at:at + width] for at in range(0, len(raw), width)]
        self._learn([cell for cell in dict.fromkeys(cells) if cell not in self.known])
        code, error = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
        for start in range(0, len(points), BLOCK):
            near = [self.known[cell] for cell in cells[start:start + BLOCK]]
            sizes = np.fromiter(map(len, near), np.int64, len(near))
            near, begins = np.concatenate(near), np.cumsum(sizes) - sizes
            distance = ((self.entries[near] - np.repeat(points[start:start + BLOCK], sizes, 0)) ** 2).sum(-1)
            least = np.minimum.reduceat(distance, begins)
            first = np.minimum.reduceat(np.where(distance == np.repeat(least, sizes), near, len(self.entries)), begins)
            code[start:start + BLOCK], error[start:start + BLOCK] = first, least
        return code, error


def _points(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch as rows, parts and components."""
    return batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, PARTS, -1)


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each entry moved to the mean of the points nearest to it, rounded down; unused entries stay."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, sums = [Cells(c) for c in codebooks], np.zeros_like(codebooks)
        counts = np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            points = _points(batch)
            for part, of in enumerate(cells):
                code, _ = of.nearest(points[:, part])
                np.add.at(sums[part], code, points[:, part])
                counts[part] += np.bincount(code, minlength=len(of.entries))
        part, entry = np.nonzero(counts)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
                               pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    size = codebooks.shape[2]
    # one row for each entry, whatever the number of vectors; sums as decimals, since they may outgrow a long
    means = (vectors.select("vector").mapInArrow(add_up, "part long, entry long, n long, sums array<long>")
             .groupBy("part", "entry").agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(i)).cast("decimal(19,0)")).alias(f"s{i}") for i in range(size)))
             .collect())
    codebooks = codebooks.copy()
    for row in means:
        codebooks[row.part, row.entry] = [int(row[f"s{i}"]) // row.n for i in range(size)]
    return codebooks


def encoded(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Each vector's code, two hexadecimal digits for each part, and its squared distance from what the code stands for."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [Cells(c) for c in codebooks]
        for batch in batches:
            points = _points(batch)
            codes, errors = zip(*(of.nearest(points[:, part]) for part, of in enumerate(cells)), strict=True)
            digits = np.stack(codes, 1).astype(np.uint8).tobytes().hex()
            yield pa.record_batch([batch.column("vec_id"), batch.column("label"), pa.array(sum(errors)), pa.array(
                [digits[at:at + 2 * PARTS] for at in range(0, len(digits), 2 * PARTS)], pa.string())], ["vec_id", "label", "error", "code"])
    return vectors.select("vec_id", "label", "vector").mapInArrow(encode, "vec_id long, label long, error long, code string")


def compress_vectors(df: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per usable vector: its code, its error, the summed error of its label, and a digest of the codebooks.

    Vectors that are null or empty or hold null or non-finite components are
    left out, as are those whose length is not that of the most frequent one
    (of equals the longest), which four must divide. The codebooks begin with
    the vectors of the smallest ids; equal ids are ordered by their vectors,
    null ids come last. Null labels count as one label. A table without usable
    vectors gives no rows. The coded table goes to the shared folder.
    """
    spark = df.sparkSession
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    usable = rows.where((F.size("vector") > 0) & F.forall(
        "vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))), F.lit(False))))
    lengths = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else PARTS
    if size % PARTS:
        raise ValueError(f"vectors of {size} components cannot be cut into {PARTS} equal parts")
    vectors = usable.where(F.size("vector") == size).withColumn("vector", scaled(F.col("vector")))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    codebooks = np.array(first["vector"].to_pylist(), np.int64).reshape(-1, PARTS, size // PARTS).swapaxes(0, 1)
    for _ in range(ROUNDS if codebooks.size else 0):
        codebooks = improved(vectors, codebooks)

    folder = run_dir(spark, "vector-codes")
    encoded(vectors, codebooks).write.parquet(folder)
    coded = spark.read.parquet(folder)
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("vec_id").alias(vec_id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's four-byte code with its error."""
    return compress_vectors(open_table(spark, data_dir, "embeddings"))
