"""Byte-level BPE over a corpus in which every distinct word is encoded once.

Texts are cut into words, and each block of documents keeps its texts as
numbers into its own word list. Only the word lists are spread by word: each
word has one owner task, which encodes it once for all blocks. The ids then go
back to the blocks, which put them in the words' positions. Words and ids stay
in Arrow arrays, so a task holds a block about once, whatever its words.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.ranks import rank_encoding, token_bytes
from cartwheel.llm.tables import documents, texts, tokenizer_file
from cartwheel.llm.words import slices, split_words

# A body has a block's texts as numbers and is sent to the block. A word list is sent to its owner, as -1 - owner.
DEALT = pa.schema([("to", pa.int64()), ("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_words", pa.list_(pa.int64())), ("data", pa.binary())])
DEALT_DDL = "to long, block long, doc_ids array<long>, doc_words array<long>, data binary"
ENCODED = pa.schema([("block", pa.int64()), ("owner", pa.int64()), ("counts", pa.binary()), ("ids", pa.binary())])
ENCODED_DDL = "block long, owner long, counts binary, ids binary"
IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary())])
# A space before white space or the end of a text belongs to a longer run. Only such texts need more than a cut at each space.
RUN = r" ([\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)"
# Stands between the words of a list; no UTF-8 text holds this byte.
BETWEEN = b"\xff"


def _packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], decompressed_size=int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def _packed_numbers(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next higher ones: they compress better side by side."""
    return _packed(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked_numbers(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(_unpacked(data), np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def joined(values: pa.BinaryArray, numbers: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """``values`` at ``numbers``, concatenated in groups of ``counts``."""
    taken = values.take(pa.array(numbers))
    if not len(taken):
        return pa.array([b""] * len(counts), pa.binary())
    ends = np.frombuffer(taken.buffers()[1], np.int32)[np.concatenate([[0], np.cumsum(counts)])]
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.tobytes()), taken.buffers()[2]])


def _word_lists(batches: Iterator[pa.RecordBatch], block_chars: int) -> Iterator[tuple[int, list, pa.ListArray]]:
    """Number, document ids and words per document of each block."""
    block, doc_ids, words, size = None, [], [], 0
    for part in (part for batch in batches for part in slices(batch)):
        block = part["row"][0].as_py() if block is None else block
        runs = pc.match_substring_regex(part["text"], RUN)
        plain = part.filter(pc.invert(runs))
        odd = part.filter(runs)
        doc_ids += plain["doc_id"].to_pylist() + odd["doc_id"].to_pylist()
        words.append(pc.split_pattern(plain["text"].cast(pa.string()), " "))
        words.append(pa.array(map(split_words, odd["text"].to_pylist()), pa.list_(pa.string())))
        size += pc.sum(pc.utf8_length(part["text"])).as_py()
        if size >= block_chars:
            yield block, doc_ids, pa.concat_arrays(words)
            block, doc_ids, words, size = None, [], [], 0
    if words:
        yield block, doc_ids, pa.concat_arrays(words)


def _dealt(block: int, doc_ids: list, words: pa.ListArray, owners: int) -> pa.Table:
    """A block's texts as numbers, and a word list for each owner of its words.

    Words are numbered by owner and place in the owner's list. A text's first
    word has no space before it, so it is a word of its own.
    """
    counts = pc.list_value_length(words).to_numpy()
    firsts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    flat = words.flatten()
    known, first = flat.dictionary_encode(), flat.take(pa.array(firsts)).dictionary_encode()
    numbers = known.indices.to_numpy().astype(np.int64)
    numbers[firsts] = len(known.dictionary) + first.indices.to_numpy()
    forms = [b" " + w for w in known.dictionary.cast(pa.binary()).to_pylist()] + first.dictionary.cast(pa.binary()).to_pylist()
    owner = np.array([zlib.crc32(form) % owners for form in forms])
    order = np.argsort(owner, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    rows = [(block, block, doc_ids, counts, _packed_numbers(place[numbers]))]
    for mine in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1):
        rows.append((-1 - owner[mine[0]], block, None, None, _packed(BETWEEN.join([forms[k] for k in mine]))))
    return _table(DEALT, rows)


def encode_forms(forms: list[str], ranks: str, at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Number of ids of each form, and all ids one after another.

    Forms that start like a word after a space are encoded as one text: the split
    pattern never joins them. Token lengths then show where each form ends.
    """
    encoding, lengths = rank_encoding(ranks), np.array(list(map(len, token_bytes(ranks))))
    counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
    for start in range(0, len(forms), at_once):
        part = forms[start : start + at_once]
        inner = np.array([re.match(r" \S", form) is not None for form in part])
        found = np.array(encoding.encode_ordinary("".join(f for f, i in zip(part, inner, strict=True) if i)), np.uint32)
        ends = np.cumsum([len(f.encode()) for f, i in zip(part, inner, strict=True) if i], dtype=np.int64)
        reached = np.cumsum(lengths[found])
        upto = np.searchsorted(reached, ends) + 1
        if not np.array_equal(reached[upto - 1], ends):
            raise RuntimeError("a token of the vocabulary spans two words")
        alone = {k: np.array(encoding.encode_ordinary(part[k]), np.uint32) for k in np.flatnonzero(~inner)}
        pieces = iter(np.split(found, upto[:-1])) if len(upto) else iter(())
        pieces = [next(pieces) if i else alone[k] for k, i in enumerate(inner)]
        counts.append(np.array(list(map(len, pieces))))
        ids += pieces
    return np.concatenate(counts), np.concatenate(ids)


def _encoded(lists: pa.Table, ranks: str) -> pa.Table:
    """Ids of the words of each list, every distinct word encoded once."""
    found = [pa.array(_unpacked(data.as_py()).split(BETWEEN), pa.binary()) for data in lists["data"]]
    known = pa.concat_arrays(found).dictionary_encode()
    counts, ids = encode_forms(known.dictionary.cast(pa.string()).to_pylist(), ranks)
    ends = np.concatenate([[0], np.cumsum(counts)]) * 4
    values = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(ids.tobytes())])
    rows, start = [], 0
    for block, to, words in zip(lists["block"].to_pylist(), lists["to"].to_pylist(), found, strict=True):
        numbers = known.indices[start : start + len(words)].to_numpy()
        rows.append((block, -1 - to, _packed_numbers(counts[numbers]), _packed(joined(values, numbers, np.array([len(numbers)]))[0].as_py())))
        start += len(words)
    return _table(ENCODED, rows)


def _assembled(body: pa.Table, encoded: pa.Table) -> pa.Table:
    """``doc_id, ids`` of a block's documents."""
    encoded = encoded.sort_by("owner")
    counts = np.concatenate([_unpacked_numbers(data.as_py()) for data in encoded["counts"]]).astype(np.int64)
    numbers, doc_words = _unpacked_numbers(body["data"][0].as_py()), body["doc_words"][0].values.to_numpy()
    if numbers.max() >= len(counts):
        raise RuntimeError("the words of a block do not fit its texts")
    ends = (np.concatenate([[0], np.cumsum(counts)]) * 4).astype(np.int32)
    data = b"".join(_unpacked(data.as_py()) for data in encoded["ids"])
    values = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends.tobytes()), pa.py_buffer(data)])
    return pa.Table.from_arrays([body["doc_ids"][0].values, joined(values, numbers, doc_words)], schema=IDS)


def encode(docs: DataFrame, ranks: str, block_chars: int = 6_000_000) -> DataFrame:
    """``doc_id, ids`` of every row, the ids as little-endian unsigned 32-bit.

    Null and empty texts have no ids; a repeated row is encoded each time. No
    rows give no rows. A block closes at the first document end after
    ``block_chars`` or up to 255 documents later, which bounds what one task
    holds. Bodies and word lists come from one reading of the texts and one
    shuffle, which both of the following steps use.
    """
    owners = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, doc_ids, words in _word_lists(batches, block_chars):
            yield from _dealt(block, doc_ids, words, owners).to_batches()

    def encode_lists(dealt: pa.Table) -> pa.Table:
        return _encoded(dealt, ranks) if dealt["to"][0].as_py() < 0 else _table(ENCODED, [])

    def assemble(dealt: pa.Table, encoded: pa.Table) -> pa.Table:
        return _assembled(dealt, encoded) if encoded.num_rows else _table(IDS, [])

    rows = texts(docs).withColumn("row", F.monotonically_increasing_id())
    dealt = rows.mapInArrow(deal, DEALT_DDL).repartition("to")
    encoded = dealt.groupBy("to").applyInArrow(encode_lists, ENCODED_DDL)
    return dealt.groupBy("to").cogroup(encoded.groupBy("block")).applyInArrow(assemble, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, from the vocabulary's table of token bytes."""

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(token_bytes(ranks), pa.binary())
        for batch in (part for whole in batches for part in slices(whole)):
            numbers = np.frombuffer(b"".join(batch["ids"].to_pylist()), "<u4")
            decoded = joined(table, numbers, pc.binary_length(batch["ids"]).to_numpy() // 4)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(look_up, "doc_id long, ids binary, decoded binary")


def encoding_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = decode(encode(documents(spark, data_dir), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
