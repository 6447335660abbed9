"""Mixing sources to target weights by capped water-filling.

Every source gets its weight's share of the mix, but no source is repeated more
than ``max_epochs`` times. What a capped source can't take goes to the others by
weight. A source's documents are then taken whole as often as its target allows,
and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tables import documents, stored

WORD = r"[^\x20\x09-\x0D]+"


def word_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words in ``text``; 0 for a null text."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))


def source_targets(sources: DataFrame, max_epochs: int = 3) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``, one row per source.

    All targets together are the size of all sources. Sources fill up in order
    of their capacity per weight. ``level`` is what a weight of 1 gets once all
    sources before a row are capped and their excess is shared out again: it
    rises with every source that is too small for its share and falls after
    that, so the highest level is the one at which no target is above its cap.
    A source with a weight of 0 or null has a target of 0.
    """
    capacity = F.col("source_size") * max_epochs
    filling = Window.orderBy(F.try_divide(capacity, F.greatest("weight", F.lit(0))).asc_nulls_last(), "source")
    before = F.coalesce(F.sum(capacity).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.greatest("weight", F.lit(0))).over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(0))
    levels = sources.withColumn("level", F.try_divide(F.sum("source_size").over(everything) - before, rest))
    share = F.greatest("weight", F.lit(0)) * F.max("level").over(everything)
    return levels.withColumn("target", F.coalesce(F.least(capacity, share), F.lit(0)).cast("double")).drop("level")


def mix(docs: DataFrame, weights: DataFrame, max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """``docs`` (with ``doc_id, source, size``) and how much of each document the mix takes.

    ``weights`` has ``source, weight``, each source once. Adds ``source_size``,
    ``target`` and ``taken``: the document's size times its whole repetitions,
    plus what a last, partial pass takes. That pass goes through a source in an
    order drawn from ``seed`` and ``doc_id`` until the target is reached, so
    one document per source may be taken in part, and the sum of ``taken`` is
    the target to the nearest word. A rerun takes the same.

    A null source is a source like any other. Empty documents take nothing.
    Repeated rows count each time. Columns of ``docs`` named like an added one
    are replaced.

    A source is cut into 4096 ranges of the drawn order. Ranges are summed
    first, so even a source with most of the rows is spread over all tasks.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", "source", "size", place.alias("place"), F.shiftright(place, 52).alias("range"))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    known = weights.select(F.col("source").alias("weighted"), "weight")
    targets = source_targets(sizes.join(known, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted"), max_epochs)
    targets = targets.select(F.col("source").alias("of"), "source_size", "target", F.round("target").cast("long").alias("budget"))

    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
    ranges = ranges.join(targets, F.col("source").eqNullSafe(F.col("of"))).select("of", F.col("range").alias("at"), "range_start", "source_size", "target", "budget")

    planned = rows.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
    within = Window.partitionBy("of", "at").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    start = F.col("range_start") + F.sum("size").over(within) - F.col("size")
    epochs = F.coalesce(F.expr("try_divide(budget - budget % source_size, source_size)"), F.lit(0)).cast("long")
    left = F.col("budget") - epochs * F.col("source_size") - start
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "taken": taken}
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in added]
    return planned.select(*kept, *[c.alias(name) for name, c in added.items()])


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of :func:`mix` as often as it is taken, with ``repetition`` from 1.

    ``text`` is whole but for a source's last document, which ends after the
    words that are left to take. Documents that nothing is taken of are left out.
    """
    rows = mixed.where("taken > 0").withColumn("repetition", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    words = F.col("taken") - (F.col("repetition") - 1) * F.col("size")
    # Cut behind the last word to take; a text that starts with white space has an empty part in front.
    parts = words + F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 2).otherwise(1)
    rest = F.element_at(F.split("text", r"[\x20\x09-\x0D]+", parts.cast("int")), -1)
    cut = F.rtrim(F.substring("text", F.lit(1), F.length("text") - F.length(rest)), F.lit(" \t\n\x0b\x0c\r"))
    return rows.withColumn("text", F.when(words < F.col("size"), cut).otherwise(F.col("text")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix takes of every document.

    Sources weigh 1, 2, 3 and so on repeating, in order of their name with a
    null last; the mix is as large as the corpus, and no source is repeated more
    than three times.
    """
    sized = stored(word_counts(documents(spark, data_dir).select("doc_id", "source", "text")).drop("text"), "document-sizes")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = sized.select("source").distinct().select("source", ((number - 1) % 3 + 1).alias("weight"))
    return mix(sized, weights).select("doc_id", "size", "source_size", "target", "taken")
