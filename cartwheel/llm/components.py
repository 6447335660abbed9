"""Connected components of a link table, by rounds that turn every component into a star."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cartwheel.llm.tables import discard, written
from cartwheel.session import scratch_path


def least_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``a, b`` in order, and the smallest node that each is connected to."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while (apart := least[a] != least[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (nearer := least[least]).sum() != least.sum():
            least = nearer
    return nodes, nodes[least]


def _contracted(links: DataFrame, at_once: int = 4_000_000) -> DataFrame:
    """Fewer links that connect the same nodes: those that a task holds at once become stars, without a shuffle."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def stars() -> pa.RecordBatch:
            nodes, least = least_reachable(*(np.concatenate([batch[c].to_numpy() for batch in held]) for c in ("a", "b")))
            return pa.RecordBatch.from_arrays([pa.array(nodes[nodes > least]), pa.array(least[nodes > least])], ["a", "b"])

        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= at_once:
                yield stars()
                held, size = [], 0
        if size:
            yield stars()

    return links.select("a", "b").mapInArrow(contract, "a long, b long")


def _starred(links: DataFrame) -> DataFrame:
    """Each node and its neighbours linked to the smallest of them (``a`` above ``b`` in every row)."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    moved = both.join(least, "a").select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``, both long); a component is named by its smallest node.

    Each task first reduces its own links to stars. A round then links every node
    to the smallest neighbour it has, so distances shrink by about half. It ends
    when the table no longer changes: then each node is linked to its component's
    name alone. A round is stored in the shared folder, and removed once the next
    one is. Links from a node to itself do not count.
    """
    spark = links.sparkSession
    state = F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("hash")
    step, before, path = _contracted(links).distinct(), None, None
    while True:
        seen, old, path = Observation(), path, scratch_path(spark, "links")
        links = written(step.observe(seen, *state), path)
        if old:
            discard(spark, old)
        after = seen.get
        if after == before or not after["links"]:
            break
        step, before = _starred(links), after
    names = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(names)
