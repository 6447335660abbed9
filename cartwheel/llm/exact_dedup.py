"""Exact de-duplication through a cuckoo-filter index of live digests.

The index answers "seen before?" from 16-bit fingerprints in two candidate
buckets. Each fingerprint has its full digest beside it, so a hit is verified
and a false one costs a comparison. The live entry of a text is the row that
stays; when a better row arrives the old entry is deleted and the new one
inserted.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents, stored, texts
from cartwheel.llm.words import slices


class Entry(NamedTuple):
    """The row that stays of ``size`` equal texts; ``row`` tells repeated rows of one document apart."""

    digest: bytes
    doc_id: int | None
    row: int
    size: int

    @property
    def rank(self) -> tuple:
        return self.doc_id is not None, self.doc_id, self.row


class CuckooIndex:
    """Live entries by digest: ``find``, ``insert``, ``delete``. It doubles when an insertion finds no room."""

    SLOTS, KICKS = 4, 200

    def __init__(self, buckets: int = 256):
        self._resize(buckets)

    def _resize(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._marks = array("H", bytes(2 * buckets * self.SLOTS))
        self._entries: list[Entry | None] = [None] * (buckets * self.SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[:2], "little") or 1
        first = int.from_bytes(digest[2:10], "little") & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self._mask

    def _slot(self, digest: bytes) -> int | None:
        mark, *buckets = self._places(digest)
        for bucket in buckets:
            for slot in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
                if self._marks[slot] == mark and self._entries[slot].digest == digest:
                    return slot
        return None

    def find(self, digest: bytes) -> Entry | None:
        slot = self._slot(digest)
        return None if slot is None else self._entries[slot]

    def delete(self, digest: bytes) -> None:
        slot = self._slot(digest)
        if slot is not None:
            self._marks[slot], self._entries[slot] = 0, None

    def insert(self, entry: Entry) -> None:
        mark, bucket, other = self._places(entry.digest)
        for turn in range(self.KICKS):
            for b in (bucket, other):
                for slot in range(b * self.SLOTS, (b + 1) * self.SLOTS):
                    if not self._marks[slot]:
                        self._marks[slot], self._entries[slot] = mark, entry
                        return
            # Both buckets are full: an entry moves out, and looks for room in its other bucket.
            slot = other * self.SLOTS + turn % self.SLOTS
            mark, self._marks[slot] = self._marks[slot], mark
            entry, self._entries[slot] = self._entries[slot], entry
            bucket = other = self._other(other, mark)
        kept = [*self, entry]
        self._resize(2 * (self._mask + 1))
        for e in kept:
            self.insert(e)

    def __iter__(self) -> Iterator[Entry]:
        return (e for e in self._entries if e is not None)


ROWS = pa.schema([("digest", pa.binary()), ("doc_id", pa.int64()), ("row", pa.int64()), ("size", pa.int64())])
ROWS_DDL = "digest binary, doc_id long, row long, size long"


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each text, A-Z read as a-z."""
    for batch in (part for whole in batches for part in slices(whole)):
        digests = [hashlib.sha256(t.lower()).digest() for t in batch["text"].to_pylist()]  # bytes: only A-Z change
        ones = pa.array([1] * len(digests), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), batch["doc_id"], batch["row"], ones], schema=ROWS)


def _live(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One entry per distinct digest of this task's rows: the largest row, and how many rows it stands for."""
    index = CuckooIndex()
    for batch in batches:
        for new in map(Entry._make, zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            old = index.find(new.digest)
            if old is not None:
                index.delete(old.digest)
                new = max(old, new, key=lambda e: e.rank)._replace(size=old.size + new.size)
            index.insert(new)
    entries = list(index)
    for start in range(0, len(entries), 10_000):
        columns = zip(*entries[start : start + 10_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, ROWS, strict=True)], schema=ROWS)


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each row's group of equal texts, and whether the row stays.

    Texts are equal when identical after lower-casing A-Z only; a null text
    equals an empty one. The row with the largest ``doc_id`` stays (a null id is
    the smallest; of repeated rows one stays). Returns ``doc_id, keep_id,
    group_size, kept, digest`` and ``row``, a number that tells the rows apart.

    Each task first indexes its own rows, so a text with millions of copies
    sends one entry per task to the task that owns its digest. A digest's
    copies are then joined to its entry; adaptive execution splits a large one.
    """
    return _groups(texts(docs).withColumn("row", F.monotonically_increasing_id()))


def _groups(rows: DataFrame) -> DataFrame:
    """:func:`duplicate_groups` of ``doc_id, text, row``."""
    rows = rows.select("doc_id", F.col("text").cast("binary").alias("text"), "row")
    digests = stored(rows.mapInArrow(_digest, ROWS_DDL), "text-digests")
    live = digests.mapInArrow(_live, ROWS_DDL).repartition("digest").mapInArrow(_live, ROWS_DDL)
    live = live.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.col("size").alias("group_size"))
    joined = digests.drop("size").join(live, "digest")
    return joined.select("doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "digest", "row")


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts.

    Row numbers depend on how Spark splits the input, which can change between
    two readings. So the rows are stored with their numbers, and both the
    digests and the rows that stay are read from there.
    """
    rows = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    numbered = rows.select(F.col("doc.doc_id").cast("long").alias("doc_id"), F.coalesce("doc.text", F.lit("")).alias("text"), "row")
    kept = _groups(numbered).where("kept").select(F.col("row").alias("kept_row"))
    return rows.join(kept, F.col("row") == F.col("kept_row"), "left_semi").select("doc.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that its text is kept under."""
    groups = duplicate_groups(documents(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
