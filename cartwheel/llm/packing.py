"""Packing documents into fixed-length training sequences by the sum-of-squares rule.

Every open sequence has a gap: the tokens that still fit. The rule puts each
piece where the sum over all gaps of (number of open sequences with that gap)
squared becomes smallest. That keeps gaps of every size on hand, so later
pieces find one that they fill exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.bpe import joined
from cartwheel.llm.tables import documents, stored, texts, tokenizer_file, written
from cartwheel.llm.words import library_encoder, slices

PIECES = "doc_id long, piece int, start long, length long, ids binary"


def token_pieces(docs: DataFrame, tokenizer: str, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of each document and its end id, cut into pieces of at most ``max_tokens``.

    Returns one row per piece: ``doc_id, piece, start, length`` and ``ids``
    (little-endian unsigned 32-bit). Only the first piece of a longer document
    can be shorter than ``max_tokens``. A null or empty text has one piece that
    holds the end id; a repeated row is a document of its own.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"].to_pylist()), strict=True):
                    ids += end
                    total = len(ids) // 4
                    first = total % max_tokens or max_tokens
                    starts = [0, *range(first, total, max_tokens)]
                    ends = [*starts[1:], total]
                    rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(starts, ends, strict=True))]
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids"])

    return texts(docs).mapInArrow(cut, PIECES)


def sum_of_squares(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, placed in the given order into bins of ``size``.

    A new bin is opened only for an item that fits no open one.
    """
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    count = np.zeros(size + 1, np.int64)
    bins, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths.tolist()):
        gaps = length + np.flatnonzero(count[length:size])
        if len(gaps):
            # A bin that moves from gap g to g - length changes the sum by 2 * (count[g - length] - count[g] + 1);
            # a bin that becomes full (gap 0) leaves the sum.
            change = 2 * (count[gaps - length] - count[gaps] + 1)
            if gaps[0] == length:
                change[0] = 1 - 2 * count[length]
            gap = int(gaps[change.argmin()])
            chosen = open_bins[gap].pop()
            count[gap] -= 1
        else:
            gap, chosen, made = size, made, made + 1
        bins[i], offsets[i] = chosen, size - gap
        if gap > length:
            open_bins[gap - length].append(chosen)
            count[gap - length] += 1
    return bins, offsets


def pack(pieces: DataFrame, max_tokens: int = 1024, group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``max_tokens``.

    Pieces are dealt evenly over groups of about ``group_rows``, whatever their
    ids, and each group fills sequences of its own, the longest pieces first.
    A group leaves about two part-filled sequences among thousands of full ones. ``pieces`` is read twice, so pass stored rows.
    Other columns are kept; no rows give no rows.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "pack_group")]
    schema = pieces.select(columns).schema.add("sequence_id", "long").add("offset", "long")

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = sum_of_squares(rows["length"].to_numpy(), max_tokens)
        return rows[columns].assign(sequence_id=(int(key[0]) << 40) + bins, offset=offsets)

    return _dealt(pieces.select(columns), group_rows).groupBy("pack_group").applyInPandas(place, schema)


def _dealt(pieces: DataFrame, group_rows: int) -> DataFrame:
    """Add ``pack_group``: even groups of about ``group_rows``."""
    groups = max(1, -(-pieces.count() // group_rows))
    return pieces.withColumn("pack_group", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))


PLACED = "doc_id long, piece int, start long, length long, offset long, ids_crc32 long"


def write_sequences(docs: DataFrame, tokenizer: str, path: str, max_tokens: int = 1024, group_rows: int = 10_000) -> DataFrame:
    """Pack ``docs`` and write the finished sequences to ``path``; returns the place of every piece.

    A written row has ``sequence_id``, ``ids`` (little-endian unsigned 32-bit) and
    ``pieces``, which says where each document stands in it. A group of pieces
    fills sequences of its own, so its task also puts their ids together.
    """
    names = [column.split()[0] for column in PLACED.split(", ")]

    def assemble(key: tuple, rows: pa.Table) -> pa.Table:
        ids, rows = rows["ids"].combine_chunks(), rows.drop(["ids"])
        longest = pc.sort_indices(rows, [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]).to_numpy()
        bins, offsets = sum_of_squares(rows["length"].to_numpy()[longest], max_tokens)
        order, counts = np.lexsort((offsets, bins)), np.bincount(bins)
        rows = rows.take(pa.array(longest[order])).append_column("offset", pa.array(offsets[order]))
        pieces = pa.StructArray.from_arrays([rows[name].combine_chunks() for name in names], names)
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
        sequence_ids = pa.array((key[0].as_py() << 40) + np.arange(len(counts)))
        return pa.table({"sequence_id": sequence_ids, "ids": joined(ids, longest[order], counts), "pieces": pa.ListArray.from_arrays(ends, pieces)})

    pieces = token_pieces(docs, tokenizer, max_tokens).withColumn("ids_crc32", F.crc32("ids"))
    groups = _dealt(stored(pieces, "token-pieces"), group_rows).groupBy("pack_group")
    fields = ", ".join(column.replace(" ", ": ") for column in PLACED.split(", "))
    sequences = groups.applyInArrow(assemble, f"sequence_id long, ids binary, pieces array<struct<{fields}>>")
    return written(sequences, path).select("sequence_id", F.inline("pieces"))


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Place of every piece of ``docs`` in its sequence, with the crc32 of its ids in their stead."""
    pieces = token_pieces(docs, tokenizer).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(pieces, "token-pieces"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack_documents(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"))
