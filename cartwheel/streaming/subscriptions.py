"""Streaming jobs over period versions and plan changes.

Each batch is merged into a keyed table (latest version wins), then only the
users the batch touched are recomputed from their complete history and their
rows replaced in the output table. A late change therefore revises the
events after it, superseded events disappear, and a replayed batch changes
nothing. Tables are bucketed by a hash of ``user_id`` so a recomputation reads
only the buckets of the users it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators import changes as ch
from cartwheel.operators import lifecycle as lc
from cartwheel.plans.periods import PERIOD_BUCKETS, read_periods_table, upsert_periods
from cartwheel.session import scratch_path
from cartwheel.sinks.tables import hash_bucket, merge_latest, read_keyed, replace_groups, table_buckets
from cartwheel.sources.tables import PLAN_CHANGES_SCHEMA, PLAN_PERIODS_SCHEMA
from cartwheel.streaming.runner import read_stream, run_to_end

USER_BUCKETS = PERIOD_BUCKETS


def _buckets(spark: SparkSession) -> int:
    return table_buckets(spark, USER_BUCKETS)


def _touched_users(batch: DataFrame) -> DataFrame:
    buckets = _buckets(batch.sparkSession)
    return batch.select("user_id").distinct().withColumn("bucket", hash_bucket("user_id", buckets))


def _rows_of(spark: SparkSession, table: str, schema: T.StructType, users: DataFrame) -> DataFrame:
    """Rows of ``users`` from a user-bucketed table, reading only their buckets."""
    buckets = users.select("bucket").distinct()
    return (
        read_keyed(spark, table, T.StructType([*schema, T.StructField("bucket", T.IntegerType())]), "user_id")
        .join(F.broadcast(buckets), "bucket", "left_semi")
        .join(users.select("user_id"), "user_id", "left_semi")
    )


def streaming_current_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Apply the period export as a stream of upserts; an older version never replaces a newer one."""
    output_dir = output_dir or scratch_path(spark, "stream-periods")
    table = f"{output_dir}/table"
    versions = read_stream(spark, data_dir, PLAN_PERIODS_SCHEMA, "plan_periods", files_per_trigger)

    def process(batch: DataFrame, epoch: int) -> None:
        upsert_periods(spark, batch, table)

    run_to_end(versions, process, f"{output_dir}/checkpoint")
    return read_periods_table(spark, table)


def streaming_lifecycle_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Keep the lifecycle event log current as period versions arrive."""
    output_dir = output_dir or scratch_path(spark, "stream-lifecycle")
    periods_table, events_table = f"{output_dir}/periods", f"{output_dir}/events"
    versions = read_stream(spark, data_dir, PLAN_PERIODS_SCHEMA, "plan_periods", files_per_trigger)

    def process(batch: DataFrame, epoch: int) -> None:
        upsert_periods(spark, batch, periods_table, bucket_by="user_id")
        users = _touched_users(batch)
        current = _rows_of(spark, periods_table, PLAN_PERIODS_SCHEMA, users).drop("bucket")
        events = lc.lifecycle_events(lc.valid_periods(current))
        fresh = events.withColumn("bucket", hash_bucket("user_id", _buckets(spark)))
        replace_groups(spark, events_table, fresh, users, ["user_id"], "bucket")

    run_to_end(versions, process, f"{output_dir}/checkpoint")
    return read_keyed(spark, events_table, "user_id long, period_id long, action_date date, action string", "user_id")


def _change_stream(
    spark: SparkSession, data_dir: str, output_dir: str, derive, schema: str, files_per_trigger: int
) -> DataFrame:
    changes_table, out_table = f"{output_dir}/changes", f"{output_dir}/table"
    changes = read_stream(spark, data_dir, PLAN_CHANGES_SCHEMA, "plan_changes", files_per_trigger)

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.withColumn("bucket", hash_bucket("user_id", _buckets(spark)))
        merge_latest(spark, changes_table, rows, key=["change_id"], version=["recorded_at"], partition_by="bucket")
        users = _touched_users(batch)
        history = _rows_of(spark, changes_table, PLAN_CHANGES_SCHEMA, users).drop("bucket")
        fresh = derive(ch.kept_changes(history)).withColumn("bucket", hash_bucket("user_id", _buckets(spark)))
        replace_groups(spark, out_table, fresh, users, ["user_id"], "bucket")

    run_to_end(changes, process, f"{output_dir}/checkpoint")
    return read_keyed(spark, out_table, schema, "user_id")


def streaming_change_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Type-2 plan periods from the change log as it arrives; late changes split or close periods."""
    output_dir = output_dir or scratch_path(spark, "stream-change-periods")
    schema = "user_id long, change_id long, plan string, from_ts timestamp, to_ts timestamp"
    return _change_stream(spark, data_dir, output_dir, ch.change_periods, schema, files_per_trigger)


def streaming_change_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Lifecycle events from the change log as it arrives; late changes revise the events after them."""
    output_dir = output_dir or scratch_path(spark, "stream-change-events")
    schema = "user_id long, change_id long, action_at timestamp, plan string, action string"
    return _change_stream(spark, data_dir, output_dir, ch.change_events, schema, files_per_trigger)
