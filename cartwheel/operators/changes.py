"""Plan change log -> type-2 periods and lifecycle events.

Changes are taken once per ``change_id`` and ordered per user by
``changed_at`` then ``change_id``. The state before a user's first change is
null (no plan). A change that repeats the current plan (null equal to null)
is dropped. Because dropping removes exactly the repeats, the previous kept
change's plan is always the previous raw change's plan, so one neighbour pass
classifies every kept change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import month_start, utc_date
from cartwheel.functions.ranks import PLAN_RANKS, plan_rank
from cartwheel.operators.sequence import adjacent

ORDER = ["changed_at", "change_id"]


def unique_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``; re-delivered copies are identical."""
    return changes.dropDuplicates(["change_id"])


def kept_changes(changes: DataFrame, keep_bucket: bool = False) -> DataFrame:
    """Changes that alter the plan, with ``prev_plan`` (the plan before them; null for none).

    With ``keep_bucket`` the day bucket stays, so :func:`change_periods`
    reuses this pass's partitioning.
    """
    nb = adjacent(
        changes.select("user_id", "change_id", "changed_at", "plan"),
        key="user_id",
        order=ORDER,
        bucket=utc_date("changed_at"),
        prev=["plan"],
        keep_bucket=keep_bucket,
    )
    return nb.where(~F.col("plan").eqNullSafe(F.col("prev_plan"))).drop("has_prev", "has_next")


def change_action(ranks: dict[str, int] = PLAN_RANKS):
    """Action of a kept change: Cancelled, Subscribed, Upgraded, Downgraded or null."""
    rank, prev_rank = plan_rank("plan", ranks), plan_rank("prev_plan", ranks)
    return (
        F.when(F.col("plan").isNull(), F.lit("Cancelled"))
        .when(F.col("prev_plan").isNull(), F.lit("Subscribed"))
        .when(rank > prev_rank, F.lit("Upgraded"))
        .when(rank < prev_rank, F.lit("Downgraded"))
    )


def change_events(kept: DataFrame, ranks: dict[str, int] = PLAN_RANKS) -> DataFrame:
    """``(user_id, change_id, action_at, plan, action)`` for every kept change."""
    return kept.select(
        "user_id", "change_id", F.col("changed_at").alias("action_at"), "plan", change_action(ranks).alias("action")
    )


def change_periods(kept: DataFrame) -> DataFrame:
    """Type-2 periods: each kept change with a plan runs until the user's next kept change."""
    bucket = None if "_bucket" in kept.columns else utc_date("changed_at")
    nb = adjacent(kept.drop("prev_plan"), key="user_id", order=ORDER, bucket=bucket, nxt=["changed_at"])
    return nb.where(F.col("plan").isNotNull()).select(
        "user_id",
        "change_id",
        "plan",
        F.col("changed_at").alias("from_ts"),
        F.col("next_changed_at").alias("to_ts"),
    )


def reported_changes(changes: DataFrame) -> DataFrame:
    """Kept changes as the log showed them at the end of their month, with ``prev_plan`` and ``month``.

    Only what was recorded before the next month counts, for the change itself
    and for the one before it. Within a month that is one fixed set of rows, so
    a neighbour pass finds the change before. A month's first change follows
    the latest one of earlier months that was known by then. Each change enters
    that lookup once, at the month from which it is both past and known, and
    the latest so far is carried from month to month.
    """
    rows = changes.select("user_id", "change_id", "changed_at", "plan", month_start(utc_date("changed_at")).alias("month"), month_start(utc_date("recorded_at")).alias("known"))
    change = F.struct(*ORDER, "plan")
    past = F.struct(F.greatest(F.add_months("month", 1), "known").alias("month"), change.alias("past"))
    asked = F.struct("month", F.lit(None).alias("past"))
    by_month = rows.select("user_id", F.inline(F.array(past, asked))).groupBy("user_id", "month").agg(F.max("past").alias("past"))
    latest = F.max("past").over(Window.partitionBy("user_id").orderBy("month"))
    before = by_month.select("user_id", "month", latest["plan"].alias("plan_before"))

    visible = rows.where("known <= month").withColumn("user_month", F.struct("user_id", "month")).drop("known")
    near = adjacent(visible, key="user_month", order=ORDER, bucket=utc_date("changed_at"), prev=["plan"])
    joined = near.join(before, ["user_id", "month"])
    previous = F.when(F.col("has_prev"), F.col("prev_plan")).otherwise(F.col("plan_before"))
    kept = joined.withColumn("prev_plan", previous).where(~F.col("plan").eqNullSafe(F.col("prev_plan")))
    return kept.select("user_id", "change_id", "changed_at", "plan", "prev_plan", "month")
