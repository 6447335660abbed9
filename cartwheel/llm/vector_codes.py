"""Vectors compressed to short codes: per part of a vector, the number of the nearest codebook entry.

Codebooks are learned in rounds over all vectors, in whole numbers, so every run
gives the same codes. The nearest entry is found by equal-average search: for two
vectors of ``d`` components, the squared difference of their sums is at most ``d``
times their squared distance. So entries are sorted by their sum and tried
outwards from a part's own sum, until the gap alone rules out all that follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored
from cartwheel.llm.whitening import finite, floored
from cartwheel.session import table_path

# Whole numbers up to this size keep squared distances and gaps within 64 bits, in parts of up to 100 components.
LARGEST = 1 << 24
_FAR = np.int64(1 << 40)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry of ``book`` nearest to each row of ``parts``, ties to the lower number, and the squared distance."""
    order = np.argsort(book.sum(axis=1), kind="stable")
    sums, own = book.sum(axis=1)[order], parts.sum(axis=1)
    width = parts.shape[1]
    found, best = np.full(len(parts), len(book)), np.full(len(parts), np.iinfo(np.int64).max // width)
    above = np.searchsorted(sums, own)
    below = above - 1
    rows = np.arange(len(parts))
    padded = np.concatenate([sums, [_FAR, -_FAR]])  # beyond the last entry, and (at -1) before the first
    while len(rows):
        up, down = padded[above[rows]] - own[rows], own[rows] - padded[below[rows]]
        # Only a squared gap strictly above d times the best distance ends the search: an equal one can still be a tie.
        gap = np.minimum(up, down)
        near = (gap < _FAR // 2) & (gap * gap <= width * best[rows])
        rows, rising = rows[near], (up <= down)[near]
        at = np.where(rising, above[rows], below[rows])
        above[rows], below[rows] = above[rows] + rising, below[rows] - ~rising
        entry = order[at]
        distance = ((parts[rows] - book[entry]) ** 2).sum(axis=1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (entry < found[rows]))
        found[rows[closer]], best[rows[closer]] = entry[closer], distance[closer]
    return found, best


def _split(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors ``x`` of a batch as an array of row, part and component."""
    values = batch["x"].flatten().to_numpy(zero_copy_only=False)
    if len(values) and np.abs(values).max() > LARGEST:
        raise ValueError(f"components above {LARGEST} after scaling are not supported")
    return values.reshape(batch.num_rows, parts, -1)


def _assigned(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[tuple]:
    """Each batch with its vectors, and the entry and squared distance of every part."""
    for batch in batches:
        if batch.num_rows:
            vectors = _split(batch, len(books))
            found = [nearest_entries(vectors[:, k], book) for k, book in enumerate(books)]
            yield batch, vectors, *(np.stack(columns, axis=1) for columns in zip(*found, strict=True))


def improved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; unused entries stay.

    Tasks send one sum per number of the codebooks, however many vectors they read.
    """
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for _, values, found, _ in _assigned(batches, books):
            cell = (found + np.arange(parts) * entries).ravel()
            np.add.at(totals, cell, np.concatenate([values, np.ones((*found.shape, 1), np.int64)], axis=2).reshape(len(cell), -1))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(totals.size)), pa.array(totals.ravel())], ["cell", "total"])

    sums = vectors.mapInArrow(add_up, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect()
    totals = np.array([total for _, total in sorted(sums)]).reshape(parts, entries, width + 1)
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), books)


def learn_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> np.ndarray:
    """Codebooks of the stored table ``vectors`` (``vec_id, x``) as an array of part, entry and component.

    They start from the vectors with the smallest ids (a null id is the largest);
    of fewer vectors than ``entries``, each gives an entry, and no vectors give none. Rounds after one that
    changed nothing are skipped, since they would not change anything either.
    """
    first = vectors.select("vec_id", "x").orderBy(F.col("vec_id").asc_nulls_last(), "x").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    books = np.array([row["x"] for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        before, books = books, improved(vectors, books)
        if np.array_equal(before, books):
            break
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` without ``x``, with ``code`` (two hex digits per part) and ``error`` (squared distance)."""
    kept = [c for c in vectors.columns if c not in ("x", "code", "error")]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, found, distance in _assigned(batches, books):
            codes = [row.tobytes().hex() for row in found.astype(np.uint8)]
            columns = [*(batch[c] for c in kept), pa.array(codes), pa.array(distance.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "code", "error"])

    schema = vectors.select(*kept, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return vectors.mapInArrow(encoded, schema)


def with_group_error(coded: DataFrame, group: str, spread: int = 64) -> DataFrame:
    """Add ``group_error``, the sum of ``error`` over all rows with an equal ``group``; nulls are equal.

    Rows of a group are dealt over ``spread`` parts, which are summed first and
    get their group's total back, so a group with most of the rows is no one task's.
    """
    rows = coded.withColumn("_part", F.pmod(F.xxhash64("vec_id", "code"), F.lit(spread)))
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.sum("error").alias("_sum"))
    totals = sums.select("_group", "_of", F.sum("_sum").over(Window.partitionBy("_group")).alias("group_error"))
    return rows.join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of"))).drop("_part", "_group", "_of", "_sum")


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, in order and joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's code of 8 parts with 16 entries each, learned in 6 rounds in steps of 1/4096.

    Embeddings that are null or hold nulls, NaN or infinities are left out; the
    others must be of one length that 8 divides. An empty table has no codes.
    """
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).where(finite(F.col("embedding")))
    vectors = stored(vectors.select("vec_id", "label", floored(F.col("embedding"), 4096).alias("x")), "scaled-vectors")
    books = learn_codebooks(vectors)
    coded = with_group_error(stored(encode(vectors, books), "vector-codes"), "label")
    return coded.select("vec_id", "code", "error", F.col("group_error").alias("label_error"), F.lit(codebooks_digest(books)).alias("codebooks_sha256"))
