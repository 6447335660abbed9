"""Chat transcripts as token ids with a loss mask.

Each turn is assembled from parts that are encoded on their own: a reserved id
opens it, the role and the text follow, and another reserved id closes it.
Because texts are encoded as ordinary text they can never produce a reserved
id; the strings that stand for reserved ids when a transcript is shown are
escaped in texts, so a shown transcript can be read back too.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.ranks import rank_encoding, token_bytes

OPEN, CLOSE, ROLE_BREAK = "<|im_start|>", "<|im_end|>", "<|br|>"
FORMATTED_DDL = "conv_id long, turn long, ids binary, loss_mask binary"
SUMMARY = pa.schema(
    [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]
)


def escape(text: str) -> str:
    """``text`` without ``<|``: a backslash more between the two signs than before."""
    return re.sub(r"<(\\*\|)", r"<\\\1", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*\|)", r"<\1", text)


def format_turns(conversations: DataFrame, ranks: str, learned_role: str = "assistant") -> DataFrame:
    """One row per turn: ``conv_id, turn, ids`` (little-endian unsigned 32-bit) and ``loss_mask`` (a byte per id).

    A transcript is the turns of a conversation in the order of ``turn``, then
    of ``ids``. The mask covers the texts of ``learned_role`` alone. The two
    reserved ids follow the vocabulary's last. A null text or role counts as
    empty; repeated rows are turns of their own.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks)
        opening = encoding.n_vocab
        break_ids = encoding.encode_ordinary("\n")
        for batch in batches:
            ids, masks = [], []
            for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True):
                head = [opening, *encoding.encode_ordinary(escape(role).replace("\n", ROLE_BREAK)), *break_ids]
                content = encoding.encode_ordinary(escape(text))
                turn = np.array([*head, *content, opening + 1, *break_ids], "<u4")
                # The mask is a running sum: up where the learned text begins, down where it ends.
                steps = np.zeros(len(turn), np.int8)
                if role == learned_role and content:
                    steps[len(head)], steps[len(head) + len(content)] = 1, -1
                ids.append(turn.tobytes())
                masks.append(np.cumsum(steps, dtype=np.int8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], pa.array(ids, pa.binary()), pa.array(masks, pa.binary())],
                ["conv_id", "turn", "ids", "loss_mask"],
            )

    empty = F.lit("")
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).alias("text"),
    )
    return rows.mapInArrow(assemble, FORMATTED_DDL)


class _Digest:
    """Running figures of one conversation, so that none is ever held whole."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.text, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, ids: np.ndarray, mask: np.ndarray, table: list[bytes]) -> None:
        shown = b"".join(map(table.__getitem__, ids.tolist())).decode()
        role, text = shown.removeprefix(OPEN).removesuffix(f"{CLOSE}\n").split("\n", 1)
        learned = unescape(b"".join(map(table.__getitem__, ids[mask].tolist())).decode())
        self.turns += 1
        self.text.update(f"{unescape(role.replace(ROLE_BREAK, '\n'))}\n{unescape(text)}\n".encode())
        self.loss.update(learned.encode())
        self.loss_chars += len(learned)
        self.chars += len(shown)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.text.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def transcript_digests(formatted: DataFrame, ranks: str) -> DataFrame:
    """Read transcripts back and describe each: turns, learned text and length.

    Turns pass through a task one by one in order, so a conversation of any
    length needs no more memory than its longest turn.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = [*token_bytes(ranks), OPEN.encode(), CLOSE.encode()]
        current, done = None, []

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done, strict=True), SUMMARY, strict=True)], schema=SUMMARY)

        for batch in batches:
            for conv_id, ids, mask in zip(*(batch[c].to_pylist() for c in ("conv_id", "ids", "loss_mask")), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8).astype(bool), table)
            if done:
                yield flushed()
                done = []
        if current:
            done = [current.row()]
            yield flushed()

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "ids")
    ddl = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "ids", "loss_mask").mapInArrow(read, ddl)
