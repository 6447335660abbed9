"""Token-id archives: one wavelet matrix per shard, stored as bit-planes.

A wavelet matrix keeps a sequence of ids as one bit-plane per binary digit,
highest first. After each plane the ids are regrouped, zeros before ones.
The number of ones before every 512th bit is stored beside the planes, so any
id can be read, counted or found without decoding the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents, texts, tokenizer_file
from cartwheel.llm.words import library_encoder, slices
from cartwheel.session import scratch_path

BLOCK = 512


class WaveletMatrix:
    """``size`` ids as ``planes`` (packed bits, highest digit first) and, per plane, the ones before each block (``ranks``)."""

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, "<u4") for r in ranks]
        self.zeros = [size - int(b[-1]) for b in self.ranks]

    @classmethod
    def of(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        """An id that needs more than ``digits`` bits is an error."""
        if len(ids) and int(ids.max()) >> digits:
            raise ValueError(f"id {ids.max()} does not fit {digits} binary digits")
        size, planes, ranks = len(ids), [], []
        ids = ids.astype(np.uint16 if digits <= 16 else np.uint32)
        for shift in range(digits - 1, -1, -1):
            ones = (ids >> shift & 1).astype(bool)
            plane = np.packbits(ones)
            counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, len(plane), BLOCK // 8), dtype=np.int64) if size else []
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4").tobytes())
            ids = np.concatenate([ids[~ones], ids[ones]])
        return cls(size, planes, ranks)

    def _ones(self, level: int, position: int) -> int:
        """Ones in a plane before ``position``."""
        block, plane = position // BLOCK, self.planes[level]
        start = block * BLOCK // 8
        inner = np.unpackbits(plane[start : position // 8 + 1])[: position - 8 * start]
        return int(self.ranks[level][block]) + int(inner.sum())

    def access(self, position: int) -> int:
        """Id at ``position``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, position)
            bit = self._ones(level, position + 1) - ones
            value = value << 1 | bit
            position = zeros + ones if bit else position - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the copies of ``token`` before ``end`` stand after the last plane."""
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            bit = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if bit else (start - a, end - b)
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Copies of ``token`` before position ``end``, by default in the whole sequence."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def locate(self, token: int, k: int) -> int | None:
        """Position of the copy of ``token`` that has ``k`` others before it, or None."""
        start, stop = self._range(token, self.size)
        if not 0 <= k < stop - start:
            return None
        position = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            ones = token >> (len(self.planes) - 1 - level) & 1
            position = self._select(level, position - self.zeros[level] if ones else position, ones)
        return position

    def _select(self, level: int, k: int, bit: int) -> int:
        """Position in a plane of the ``bit`` that has ``k`` equal ones before it."""
        before = self.ranks[level]
        counts = before.astype(np.int64) if bit else np.minimum(np.arange(len(before)) * BLOCK, self.size) - before
        block = int(np.searchsorted(counts, k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * BLOCK // 8 : (block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(counts[block])])

    def ids(self) -> np.ndarray:
        """The whole sequence."""
        values = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            before = np.empty_like(values)
            before[~ones] = values[:zeros]
            before[ones] = values[zeros:] | values.dtype.type(1 << digit)
            values = before
        return values


SHARDS = pa.schema(
    [("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))]
)
SHARDS_DDL = "part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, planes array<binary>, ranks array<binary>"


def write_token_archive(docs: DataFrame, path: str, tokenizer: str, digits: int = 16, end_id: int = 2, shard_tokens: int = 1 << 21) -> None:
    """Encode ``docs`` and write their ids to ``path`` in ascending ``doc_id`` order.

    Every document is followed by ``end_id``. A shard closes at the first
    document end after ``shard_tokens``; each is one row of a compressed
    Parquet file, with the ids and token counts of its documents beside the
    planes. An id beyond ``digits`` binary digits is an error. Null texts count as empty,
    null ids come first, and a repeated row is written each time. No rows give
    an archive without shards.
    """
    end = np.array([end_id], "<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, held, size = [], [], 0

        def closed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            matrix = WaveletMatrix.of(ids, digits)
            row = (part, shard, len(ids), doc_ids, [len(h) // 4 for h in held], [p.tobytes() for p in matrix.planes], [b.tobytes() for b in matrix.ranks])
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SHARDS, strict=True)], schema=SHARDS)

        for batch in batches:
            for piece in slices(batch):
                for doc_id, ids in zip(piece["doc_id"].to_pylist(), encoder.encode(piece["text"].to_pylist()), strict=True):
                    doc_ids.append(doc_id)
                    held.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= shard_tokens:
                        yield closed()
                        doc_ids, held, size, shard = [], [], 0, shard + 1
        if held:
            yield closed()

    ordered = texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(build, SHARDS_DDL).write.option("compression", "zstd").parquet(path)


def read_token_archive(spark: SparkSession, path: str) -> DataFrame:
    """Shards of an archive with ``start``, the number of tokens in all shards before."""
    shards = spark.read.schema(SHARDS_DDL).parquet(path)
    # One row per writing task first, so that the running sum over everything has few rows to order.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("shard_start"))
    starts = starts.join(parts, "part").select("part", "shard", (F.col("part_start") + F.col("shard_start")).alias("start"))
    return shards.join(starts, ["part", "shard"])


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, WaveletMatrix]]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard = {name: batch[name][row].as_py() for name in batch.schema.names}
            yield shard, WaveletMatrix(shard["n_tokens"], shard.pop("planes"), shard.pop("ranks"))


def archived_documents(shards: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the shards, decoded from the planes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _matrices(batches):
            data = matrix.ids().astype("<u4").tobytes()
            sizes = np.array(shard["doc_tokens"], np.int64)
            ends = np.cumsum(sizes)
            ids = [data[4 * a : 4 * b] for a, b in zip(ends - sizes, ends, strict=True)]
            columns = [pa.array(shard["doc_ids"], pa.int64()), pa.array(shard["start"] + ends - sizes), pa.array(sizes), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    columns = shards.select("start", "n_tokens", "doc_ids", "doc_tokens", "planes", "ranks")
    return columns.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def token_counts(shards: DataFrame, tokens: list[int]) -> DataFrame:
    """``token, occurrences`` of each of ``tokens`` in an archive, 0 included; no id is decoded."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(tokens), np.int64)
        for _, matrix in _matrices(batches):
            totals += [matrix.count(token) for token in tokens]
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(totals)], ["token", "occurrences"])

    found = shards.select("n_tokens", "planes", "ranks").mapInArrow(count, "token long, occurrences long")
    return found.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def token_places(shards: DataFrame, token: int) -> DataFrame:
    """``doc_id, position`` of each occurrence of ``token``; positions count from the document's start."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, matrix in _matrices(batches):
            places = np.array([matrix.locate(token, k) for k in range(matrix.count(token))], np.int64)
            starts = np.cumsum([0, *shard["doc_tokens"]])
            document = np.searchsorted(starts, places, "right") - 1
            doc_ids = pa.array(shard["doc_ids"], pa.int64()).take(pa.array(document))
            yield pa.RecordBatch.from_arrays([doc_ids, pa.array(places - starts[document])], ["doc_id", "position"])

    return shards.select("n_tokens", "doc_ids", "doc_tokens", "planes", "ranks").mapInArrow(locate, "doc_id long, position long")


def token_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all documents, then return what the archive holds of each: where it starts, its length and crc32."""
    path = scratch_path(spark, "token-archive")
    write_token_archive(documents(spark, data_dir), path, tokenizer_file("word_bpe_49k.json"))
    read = archived_documents(read_token_archive(spark, path))
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
