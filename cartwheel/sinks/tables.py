"""Keyed Parquet tables with an idempotent merge.

A table is a folder of Parquet files partitioned by one column. Every key lives
in exactly one partition (a trading day, or a hash bucket of the key), so a
merge reads and rewrites only the partitions that the incoming batch touches,
using dynamic partition overwrite. Merging keeps, per key, the row with the
greatest version, so replaying a batch, or loading batches in another order,
leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.session import materialize


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether rows were written to ``path``; a missing or an empty folder holds no table."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    return True


def read_keyed(spark: SparkSession, path: str, schema: T.StructType | str, key: str) -> DataFrame:
    """The columns of ``schema`` from a keyed table; no rows if nothing was written yet.

    Rows without a ``key`` only mark a partition that has lost its last row.
    """
    empty = spark.createDataFrame([], schema)
    return spark.read.parquet(path).where(F.col(key).isNotNull()).select(*empty.columns) if table_exists(spark, path) else empty


BUCKETS_SETTING = "spark.cartwheel.tableBuckets"


def table_buckets(spark: SparkSession, default: int = 64) -> int:
    """Hash buckets per keyed table, from the session setting ``spark.cartwheel.tableBuckets``.

    A merge rewrites every bucket its batch touches, so size buckets to a few
    hundred megabytes each: more buckets for bigger tables. The count is
    part of a table's layout, so keep it fixed for the life of a table.
    """
    return int(spark.conf.get(BUCKETS_SETTING, str(default)))


def hash_bucket(key: str, buckets: int) -> Column:
    """Stable bucket number of a key, for tables keyed by an id."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def latest_per_key(df: DataFrame, key: Sequence[str], version: Sequence[str]) -> DataFrame:
    """Per key, the row with the greatest ``version`` (then greatest other values).

    A partial ``max`` over a struct (no window), so a hot key costs one row
    per task before the shuffle.
    """
    key = list(key)
    others = [c for c in df.columns if c not in key and c not in version]
    best = df.groupBy(*key).agg(F.max(F.struct(*version, *others)).alias("_row"))
    return best.select(*key, *[F.col(f"_row.{c}").alias(c) for c in [*version, *others]]).select(*df.columns)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite exactly the partitions present in ``df``; others stay untouched.

    Rows are rebalanced on the partition column first: each partition gets
    few files, and adaptive execution splits a partition that holds a large
    share of the rows (a busy day) across several tasks.
    """
    (
        df.hint("rebalance", partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def merge_latest(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    key: Sequence[str],
    version: Sequence[str],
    partition_by: str,
) -> None:
    """Upsert ``batch`` into the table at ``path``: per key the greatest version wins.

    Only partitions the batch touches are read and rewritten. Their distinct
    values (days or buckets) are few by construction, so they are broadcast to
    prune the scan. When existing rows are read, the merged rows are
    checkpointed before the overwrite so the write never reads the files it
    replaces.
    """
    batch = batch.select(*batch.columns)
    if table_exists(spark, path):
        touched = batch.select(partition_by).distinct()
        existing = spark.read.parquet(path).join(F.broadcast(touched), partition_by, "left_semi")
        merged = materialize(latest_per_key(existing.select(*batch.columns).unionByName(batch), key, version))
    else:
        merged = latest_per_key(batch, key, version)
    replace_partitions(merged, path, partition_by)


def replace_groups(
    spark: SparkSession, path: str, fresh: DataFrame, affected: DataFrame, group: Sequence[str], partition_by: str
) -> None:
    """Replace all rows of the ``affected`` groups with ``fresh`` rows.

    ``affected`` holds the group keys plus ``partition_by``; ``fresh`` holds the
    complete new rows of exactly those groups. Rows of other groups in the
    touched partitions are kept. Re-running with the same input gives the
    same table. Read it with :func:`read_keyed`.
    """
    group = list(group)
    if table_exists(spark, path):
        touched = affected.select(partition_by).distinct()
        existing = (
            spark.read.parquet(path)
            .where(F.col(group[0]).isNotNull())
            .join(F.broadcast(touched), partition_by, "left_semi")
            .join(affected.select(*group).distinct(), group, "left_anti")
        )
        combined = materialize(existing.select(*fresh.columns).unionByName(fresh))
        # Only partitions with rows are overwritten, so one that lost its last row gets a row without values.
        emptied = touched.join(combined.select(partition_by).distinct(), partition_by, "left_anti")
        combined = combined.unionByName(emptied, allowMissingColumns=True)
    else:
        combined = fresh
    replace_partitions(combined, path, partition_by)
