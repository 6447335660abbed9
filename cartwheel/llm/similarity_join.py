"""Near-duplicate groups: all documents whose shingle sets have a Jaccard similarity of at least 0.75.

The join is exact and runs in four steps.

1. Every text becomes a set of shingle hashes; equal sets are one from here on.
2. Two sets that link share three quarters of the larger one. So a set can only
   link if that share of its shingles occurs in other sets at all. Most do not.
3. Sets that link also share a shingle among the first quarter of each, in any
   common order of shingles. Sets that share one, directly or through others,
   form a candidate group. Widespread shingles come last in that order, so
   common passages do not tie unrelated texts together.
4. Each group is searched with signature trees. Their nodes hold the sets' OR-ed
   bitmaps and size range. Two trees are walked together, and a pair of nodes is
   left out when its largest possible overlap is too small for a link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.components import connected_components
from cartwheel.llm.shingles import shingle_sets
from cartwheel.llm.tables import documents, stored, texts
from cartwheel.llm.words import slices

PERCENT = 75
LEAF = 32


def linked(shared: int | np.ndarray, a: int | np.ndarray, b: int | np.ndarray) -> bool | np.ndarray:
    """Whether sets of ``a`` and ``b`` shingles with ``shared`` common ones are similar enough."""
    return 100 * shared >= PERCENT * (a + b - shared)


def _set_id(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    for batch in batches:
        for part in slices(batch):
            yield part["doc_id"].to_pylist(), shingle_sets(part["text"].to_pylist())


def _batch(schema: dict[str, pa.DataType], columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values(), strict=True)], list(schema))


def describe_sets(rows: DataFrame) -> DataFrame:
    """``doc_id, set_id, n_shingles`` of every row; equal sets have equal ids."""
    schema = {"doc_id": pa.int64(), "set_id": pa.int64(), "n_shingles": pa.int64()}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, sets in _sets(batches):
            yield _batch(schema, [doc_ids, list(map(_set_id, sets)), list(map(len, sets))])

    return rows.mapInArrow(describe, "doc_id long, set_id long, n_shingles long")


def shared_shingles(rows: DataFrame, ranges: int, widespread: int = 50) -> DataFrame:
    """How much of each set occurs in other sets, and which shingles are widespread.

    Shingles are dealt by ``ranges`` of their hash as packed arrays. Returns two
    kinds of rows: ``set_ids, sizes, shared`` (binary arrays, to be summed by
    set), and ``widespread`` with ``frequency``: shingles of at least
    ``widespread`` sets. 32 bits within a range tell shingles apart; a clash
    makes a shingle look shared, which costs time and loses nothing.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = {"range": pa.int32(), "source": pa.int64(), "set_ids": pa.binary(), "sizes": pa.binary(), "shingles": pa.binary()}
        held, size = {}, 0

        def dealt() -> pa.RecordBatch:
            ids, sets = np.array(list(held), np.int64), list(held.values())
            sizes, flat = np.array(list(map(len, sets))), np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            at = _range_of(flat, ranges)
            order = np.argsort(at, kind="stable")
            columns = [[] for _ in schema]
            for k, part in enumerate(np.split(order, np.searchsorted(at[order], np.arange(1, ranges)))):
                if len(part):
                    mine, counts = np.unique(owner[part], return_counts=True)
                    values = (k, int(ids[0]), ids[mine].tobytes(), counts.astype(np.uint32).tobytes(), flat[part].astype(np.uint32).tobytes())
                    for column, value in zip(columns, values, strict=True):
                        column.append(value)
            return _batch(schema, columns)

        for _, sets in _sets(batches):
            held.update((_set_id(s), s) for s in sets if len(s))
            size += sum(map(len, sets))
            if size > 3_000_000:
                yield dealt()
                held, size = {}, 0
        if held:
            yield dealt()

    def count(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        ids = [np.frombuffer(b, np.int64) for b in parts["set_ids"]]
        sizes = [np.frombuffer(b, np.uint32) for b in parts["sizes"]]
        values = np.concatenate([np.frombuffer(b, np.uint32) for b in parts["shingles"]])
        owners = np.repeat(np.concatenate(ids), np.concatenate(sizes))
        order = np.lexsort((owners, values))
        values, sorted_owners = values[order], owners[order]
        begins = np.concatenate([[True], values[1:] != values[:-1]])
        group = np.cumsum(begins) - 1
        # Copies of one set arrive from several tasks and count once.
        distinct = begins | np.concatenate([[True], sorted_owners[1:] != sorted_owners[:-1]])
        frequency = np.bincount(group, distinct).astype(np.int64)
        several = np.empty(len(values), np.int64)
        several[order] = frequency[group] > 1
        ends = np.cumsum(np.concatenate(sizes), dtype=np.int64)
        shared = np.add.reduceat(several, np.concatenate([[0], ends[:-1]])).astype(np.uint32)
        rows = pd.DataFrame({
            "source": parts["source"],
            "set_ids": parts["set_ids"],
            "sizes": parts["sizes"],
            "shared": [s.tobytes() for s in np.split(shared, np.cumsum(list(map(len, ids)))[:-1])],
        })
        often = frequency >= widespread
        common = pd.DataFrame({"widespread": (int(key[0]) << 32) + values[begins][often].astype(np.int64), "frequency": frequency[often]})
        return pd.concat([rows, common]).reindex(columns=["source", "set_ids", "sizes", "shared", "widespread", "frequency"]).astype(
            {"source": "Int64", "widespread": "Int64", "frequency": "Int64"}
        )

    dealt = rows.mapInArrow(deal, "range int, source long, set_ids binary, sizes binary, shingles binary")
    return dealt.groupBy("range").applyInPandas(count, "source long, set_ids binary, sizes binary, shared binary, widespread long, frequency long")


def _range_of(shingles: np.ndarray, ranges: int) -> np.ndarray:
    """Range of each shingle, from the upper half of its bits."""
    return (shingles >> np.uint64(32)).astype(np.int64) * ranges >> 32


def linkable_sets(counted: DataFrame) -> DataFrame:
    """``set_id`` of the sets that share enough of their shingles with others to link with one."""

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        ids, sizes, shared = (np.concatenate([np.frombuffer(b, t) for b in parts[c]]) for c, t in (("set_ids", np.int64), ("sizes", np.uint32), ("shared", np.uint32)))
        ids, place = np.unique(ids, return_inverse=True)
        enough = 100 * np.bincount(place, shared) >= PERCENT * np.bincount(place, sizes)
        return pd.DataFrame({"set_id": ids[enough]})

    parts = counted.where("set_ids is not null").select("source", "set_ids", "sizes", "shared")
    return parts.groupBy("source").applyInPandas(add_up, "set_id long").distinct()


def candidate_links(sets: DataFrame, widespread: np.ndarray, frequency: np.ndarray, ranges: int, few: int = 32) -> DataFrame:
    """Links (``a, b``) that join all sets which share enough shingles among the first of each to be similar.

    Common shingles of similar sets are the more numerous, the more of each set
    is looked at. So every set sends a quarter of its shingles and :func:`_least_shared`
    more, and similar sets meet at that many of them. Unrelated sets, which share
    a phrase by chance, do not, however many texts there are. A shingle of more
    than ``few`` sets joins all of them at once instead of pair by pair.
    """
    order = np.argsort(widespread)
    known = sets.sparkSession.sparkContext.broadcast((widespread[order], frequency[order]))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, often = known.value
        for batch in batches:
            for set_id, data in zip(batch["set_id"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
                shingles = np.frombuffer(data, np.uint64)
                size = len(shingles)
                names = (_range_of(shingles, ranges) << 32) + (shingles & np.uint64(0xFFFFFFFF)).astype(np.int64)
                ranks = np.zeros(size, np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, names), len(common) - 1)
                    ranks = np.where(common[at] == names, often[at], 0)
                count = size - -(-PERCENT * size // 100) + int(_least_shared(size))
                keys = shingles[np.argsort(ranks, kind="stable")[:count]].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), set_id)), pa.array(np.full(len(keys), size))], ["shingle", "a", "size"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(np.stack([batch[c].to_numpy() for c in ("shingle", "a", "size")]))
            size += batch.num_rows
            if size >= 500_000:
                rows = np.concatenate(held, axis=1)
                last = int(np.searchsorted(rows[0], rows[0, -1]))  # more sets of this shingle may follow
                yield from _meetings(rows[:, :last], few)
                rest = rows[:, last:]
                if rest.shape[1] > few:
                    yield from _meetings(rest, few)
                    rest = rest[:, : few + 1]  # enough to join the others to the same set
                held, size = [rest], rest.shape[1]
        if size:
            yield from _meetings(np.concatenate(held, axis=1), few)

    keys = sets.select("set_id", "shingles").mapInArrow(first, "shingle long, a long, size long")
    met = keys.repartition("shingle").sortWithinPartitions("shingle", "a").mapInArrow(meet, "a long, b long, least long")
    return met.groupBy("a", "b").agg(F.count("*").alias("shared"), F.min("least").alias("least")).where("shared >= least").select("a", "b")


def _least_shared(size: np.ndarray | int) -> np.ndarray | int:
    """How many of the shingles sent by two similar sets are common, the smaller set having ``size``."""
    return 1 + size // 16


def _meetings(rows: np.ndarray, few: int) -> Iterator[pa.RecordBatch]:
    """``a, b, least`` for sets (``shingle, set, size``, in order) with a common shingle; ``least`` meetings make a link."""
    shingles, ids, sizes = rows
    starts = np.flatnonzero(np.diff(shingles, prepend=shingles[:1] - 1))
    counts = np.diff(np.append(starts, len(shingles)))
    start, count = np.repeat(starts, counts), np.repeat(counts, counts)
    at = np.arange(len(shingles))
    joined = (count > few) & (at > start)
    yield _links(ids[joined], ids[start[joined]], np.ones(joined.sum(), np.int64))
    open_ = np.flatnonzero((count > 1) & (count <= few))
    for step in range(1, few):
        open_ = open_[open_ + step < (start + count)[open_]]
        if not len(open_):
            break
        small, large = np.minimum(sizes[open_], sizes[open_ + step]), np.maximum(sizes[open_], sizes[open_ + step])
        near = 100 * small >= PERCENT * large
        yield _links(ids[open_ + step][near], ids[open_][near], _least_shared(small[near]))


def _links(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(least)], ["a", "b", "least"])


class SignatureTree:
    """Nodes over sets in a given order; every node covers ``LEAF`` sets, or eight nodes of the level below.

    ``levels`` go from the leaves to the root. A level has the nodes' OR-ed
    bitmaps, least and largest set size, and the most shingles by which a set
    exceeds its bits (those that fall on a bit already set).
    """

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        excess = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.sets = bitmaps, sizes, sizes, excess
        self.levels = [self._above(self.sets, LEAF)]
        while len(self.levels[-1][0]) > 1:
            self.levels.append(self._above(self.levels[-1], 8))

    @staticmethod
    def _above(below: tuple, width: int) -> tuple:
        starts = np.arange(0, len(below[0]), width)
        functions = np.bitwise_or, np.minimum, np.maximum, np.maximum
        return tuple(f.reduceat(values, starts, axis=0) for f, values in zip(functions, below, strict=True))


def may_link(a: tuple, b: tuple) -> np.ndarray:
    """For all pairs of nodes (or sets) of two levels: whether sets below them can be similar enough."""
    (bits_a, least_a, most_a, excess_a), (bits_b, least_b, most_b, excess_b) = a, b
    overlap = np.bitwise_count(bits_a[:, None] & bits_b[None]).sum(axis=2, dtype=np.int64) + np.minimum(excess_a[:, None], excess_b[None])
    overlap = np.minimum(overlap, np.minimum(most_a[:, None], most_b[None]))
    # shared >= p * (a + b - shared) for shares p, solved for shared; and no set can share more than the smaller size.
    enough = (100 + PERCENT) * overlap >= PERCENT * (least_a[:, None] + least_b[None])
    return enough & (100 * most_a[:, None] >= PERCENT * least_b[None]) & (100 * most_b[None] >= PERCENT * least_a[:, None])


def tree_links(sets: list[np.ndarray], sides: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect all similar sets, as few as do so.

    ``sides`` are 0 or 1. If both occur, only sets of different sides are
    compared. Sets that are connected already are not compared again.
    """
    width = max(4, 1 << int(max(map(len, sets)) // 32).bit_length())
    trees, members = [], []
    for side in np.unique(sides):
        # Similar sets mostly have the same smallest shingle, so this order puts them into the same nodes.
        mine = np.array(sorted(np.flatnonzero(sides == side), key=lambda k: (sets[k][0], len(sets[k]))))
        bits = np.zeros((len(mine), 64 * min(width, 256)), bool)
        for row, k in enumerate(mine):
            bits[row, (sets[k] >> np.uint64(20)).astype(np.int64) % bits.shape[1]] = True
        trees.append(SignatureTree(np.packbits(bits, axis=1).view(np.uint64), np.array([len(sets[k]) for k in mine])))
        members.append(mine)
    a, b = trees[0], trees[-1]
    of_a, of_b = members[0], members[-1]
    group, links = np.arange(len(sets)), []

    # Shingles are numbered, so that those of one set can be marked and looked up for a leaf of others at once.
    numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
    numbered = np.split(numbers, np.cumsum(list(map(len, sets)))[:-1])
    marked = np.zeros(numbers.max() + 1, bool)
    flat_b, ends_b = np.concatenate([numbered[k] for k in of_b]), np.cumsum([0, *(len(sets[k]) for k in of_b)])

    def compare(x: int, y: int) -> None:
        rows, columns = (np.arange(k * LEAF, min((k + 1) * LEAF, len(m))) for k, m in ((x, of_a), (y, of_b)))
        apart = group[of_a[rows]][:, None] != group[of_b[columns]][None]
        if not apart.any():
            return
        possible = apart & may_link(tuple(v[rows] for v in a.sets), tuple(v[columns] for v in b.sets))
        begin, end = ends_b[columns[0]], ends_b[columns[-1] + 1]
        for i in np.flatnonzero(possible.any(axis=1)):
            left = of_a[rows[i]]
            if not (group[of_b[columns[possible[i]]]] != group[left]).any():
                continue
            marked[numbered[left]] = True
            shared = np.add.reduceat(marked[flat_b[begin:end]], ends_b[columns] - begin, dtype=np.int64)
            marked[numbered[left]] = False
            for j in np.flatnonzero(possible[i] & linked(shared, len(sets[left]), b.sets[1][columns])):
                right = of_b[columns[j]]
                if group[left] != group[right]:
                    links.append((int(left), int(right)))
                    group[group == group[right]] = group[left]

    def children(level: int, node: int, tree: SignatureTree) -> np.ndarray:
        return np.arange(node * 8, min(node * 8 + 8, len(tree.levels[level - 1][0])))

    # Both trees are walked from their roots; the higher node is opened first, so that levels stay equal.
    open_pairs = [(len(a.levels) - 1, 0, len(b.levels) - 1, 0)]
    while open_pairs:
        level_a, x, level_b, y = open_pairs.pop()
        if level_a == level_b == 0:
            compare(x, y)
            continue
        xs = children(level_a, x, a) if level_a >= level_b else np.array([x])
        ys = children(level_b, y, b) if level_b >= level_a else np.array([y])
        next_a, next_b = level_a - (level_a >= level_b), level_b - (level_b >= level_a)
        near = may_link(tuple(v[xs] for v in a.levels[next_a]), tuple(v[ys] for v in b.levels[next_b]))
        pairs = [(next_a, int(xs[i]), next_b, int(ys[j])) for i, j in np.argwhere(near) if a is not b or xs[i] <= ys[j]]
        open_pairs += sorted(pairs, key=lambda p: -abs(p[1] - p[3]))  # nodes beside themselves come first
    return links


def similar_links(sets: DataFrame, groups: DataFrame, block: int = 3_000) -> DataFrame:
    """Links (``a, b``) that connect the similar sets of each group (``node, component``).

    A group of more than ``block`` sets is cut into blocks, and every two blocks
    meet in a task of their own, so no task holds more than two blocks.
    """
    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    rows = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id").join(sizes, "component")
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select("component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "set_id", "shingles")

    def search(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set_id"].to_numpy()
        links = tree_links([np.frombuffer(s, np.uint64) for s in rows["shingles"]], (rows["own"] != key[1]).to_numpy().astype(int))
        return pd.DataFrame({"a": [ids[i] for i, _ in links], "b": [ids[j] for _, j in links]}, dtype="int64")

    return rows.groupBy("component", "low", "high").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, max_widespread: int = 500_000) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row.

    ``component_id`` is the smallest ``doc_id`` that is reachable over links,
    the row's own included. A text without words has no shingles and no links.
    Null texts count as empty, repeated rows link with each other, and a null id
    names a component only where no other does. Equal 64-bit hashes are taken as
    equal shingles.

    The ``max_widespread`` most frequent shingles are sent to all tasks, to be
    ordered last; which ones are known changes the work and not the result.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = texts(docs).select("doc_id", F.col("text").cast("binary").alias("text"))
    described = stored(describe_sets(rows), "shingle-sets")
    counted = stored(shared_shingles(rows, ranges), "shared-shingles")
    frequent = counted.where("widespread is not null").orderBy(F.desc("frequency"), "widespread").limit(max_widespread)
    widespread = frequent.select("widespread", "frequency").toPandas().astype("int64")

    linkable = described.join(linkable_sets(counted), "set_id").groupBy("set_id").agg(F.min("doc_id").alias("kept_id"))
    kept = rows.join(linkable.select("kept_id").distinct(), F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    sets = stored(_shingle_rows(kept).dropDuplicates(["set_id"]).join(linkable.select("set_id"), "set_id"), "linkable-sets")
    groups = stored(connected_components(candidate_links(sets, widespread["widespread"].to_numpy(), widespread["frequency"].to_numpy(), ranges)), "candidate-groups")
    # Stored first: in one stage, each task would need two Python workers, which stay afterwards and keep their memory.
    components = connected_components(stored(similar_links(sets, groups), "similar-links"))

    classes = described.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    classes = classes.withColumn("class", F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")))
    least = classes.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("least"))
    return classes.join(least, "class", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def _shingle_rows(rows: DataFrame) -> DataFrame:
    schema = {"set_id": pa.int64(), "shingles": pa.binary()}

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches):
            sets = [s for s in sets if len(s)]
            yield _batch(schema, [list(map(_set_id, sets)), [s.tobytes() for s in sets]])

    return rows.mapInArrow(shingled, "set_id long, shingles binary")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``."""
    kept = near_duplicates(docs).where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    return rows.join(kept, F.col("doc.doc_id").eqNullSafe(F.col("kept_id")), "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicates(documents(spark, data_dir))
