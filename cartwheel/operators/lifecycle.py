"""Subscription periods -> lifecycle events.

Periods come as a type-2 history: one row per version of a period. The latest
``updated_at`` of a ``period_id`` is its current version. Days are ``d-MMM-yy``
text; a period whose start or (non-null) end does not parse is set aside.

Each user's periods are ordered by ``from_date`` then ``period_id``; ``prev``
and ``next`` are the adjacent periods only. Every period gives one start event
dated at its start:

* ``Subscribed`` when there is no previous period, it is open, or it ended
  before this one starts;
* else ``Upgraded`` / ``Downgraded`` when the plan rank rises / falls;
* else a null action (same rank, or an unranked plan), and the row is kept.

A period with an end also gives ``Cancelled`` at that end when no next period
exists or the next one starts after the end; a next period starting on the
end day continues it, one starting the day after does not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.dates import parse_day
from cartwheel.functions.ranks import PLAN_RANKS, plan_rank
from cartwheel.operators.sequence import adjacent

PERIOD_COLUMNS = ["period_id", "user_id", "from_date", "to_date", "plan"]
EVENT_COLUMNS = ["user_id", "period_id", "action_date", "action"]


def current_versions(versions: DataFrame, key: str = "period_id", version: str = "updated_at") -> DataFrame:
    """The latest version of every key, all columns as they were written.

    A ``max`` over a struct led by the version column is a partial
    aggregate keyed by ``period_id`` (no window), so copies of a version
    collapse before the shuffle.
    """
    others = [c for c in versions.columns if c not in (key, version)]
    latest = versions.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return latest.select(key, *[F.col(f"_v.{c}").alias(c) for c in others], F.col(f"_v.{version}").alias(version)).select(
        *versions.columns
    )


def with_parsed_days(current: DataFrame) -> DataFrame:
    """Add ``from_day``, ``to_day`` and ``valid`` (start parses; end is null or parses)."""
    parsed = current.withColumns({"from_day": parse_day("from_date"), "to_day": parse_day("to_date")})
    valid = F.col("from_day").isNotNull() & (F.col("to_date").isNull() | F.col("to_day").isNotNull())
    return parsed.withColumn("valid", valid)


def valid_periods(current: DataFrame) -> DataFrame:
    """``(period_id, user_id, from_date, to_date, plan)`` with dates, for periods that parse."""
    parsed = with_parsed_days(current).where("valid")
    return parsed.select(
        "period_id",
        "user_id",
        F.col("from_day").alias("from_date"),
        F.col("to_day").alias("to_date"),
        "plan",
    )


def quarantined_periods(current: DataFrame) -> DataFrame:
    """Current periods whose day text does not parse, raw text unchanged."""
    parsed = with_parsed_days(current).where(~F.col("valid"))
    return parsed.select("period_id", "user_id", "from_date", "to_date")


def with_neighbors(
    periods: DataFrame, ranks: dict[str, int] = PLAN_RANKS, keep_bucket: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """Add ``plan_rank`` and the adjacent periods' fields.

    Adds ``prev_to_date``, ``prev_plan_rank``, ``next_from_date``, ``has_prev``
    and ``has_next`` (and the day bucket with ``keep_bucket``, for a following
    carry-forward pass). ``also`` names further columns of the previous period;
    carry only what is used, so that one shuffle of the periods serves both levels.
    """
    ranked = periods.withColumn("plan_rank", plan_rank("plan", ranks))
    return adjacent(
        ranked,
        key="user_id",
        order=["from_date", "period_id"],
        bucket=F.col("from_date"),
        prev=["to_date", "plan_rank", *also],
        nxt=["from_date"],
        keep_bucket=keep_bucket,
    )


def start_action():
    """The start event's action over a frame from :func:`with_neighbors`."""
    return (
        F.when(
            F.col("prev_to_date").isNull() | (F.col("prev_to_date") < F.col("from_date")), F.lit("Subscribed")
        )
        .when(F.col("plan_rank") > F.col("prev_plan_rank"), F.lit("Upgraded"))
        .when(F.col("plan_rank") < F.col("prev_plan_rank"), F.lit("Downgraded"))
    )


def is_cancelled():
    """Whether the period's end is a cancellation, over a frame from :func:`with_neighbors`."""
    return F.col("to_date").isNotNull() & (
        F.col("next_from_date").isNull() | (F.col("next_from_date") > F.col("to_date"))
    )


def classified(neighbors: DataFrame) -> DataFrame:
    """Add ``start_action`` and ``cancelled`` to a frame from :func:`with_neighbors`."""
    return neighbors.withColumns({"start_action": start_action(), "cancelled": is_cancelled()})


def start_events(neighbors: DataFrame) -> DataFrame:
    """One start row per period: ``(user_id, period_id, action_date, action)``."""
    return neighbors.select(
        "user_id", "period_id", F.col("from_date").alias("action_date"), start_action().alias("action")
    )


def end_events(neighbors: DataFrame) -> DataFrame:
    """``Cancelled`` rows for periods that no later period continues."""
    return neighbors.where(is_cancelled()).select(
        "user_id", "period_id", F.col("to_date").alias("action_date"), F.lit("Cancelled").alias("action")
    )


def union_events(neighbors: DataFrame) -> DataFrame:
    """Start rows followed by end rows, appended by name and keeping duplicates (UNION ALL).

    Gives the same rows as :func:`events`; written as two branches over one
    neighbour frame, it is the shape to use when the branches are produced
    separately (for example by two teams or two jobs).
    """
    return start_events(neighbors).unionByName(end_events(neighbors))


def events(neighbors: DataFrame, with_order: bool = False) -> DataFrame:
    """Start and end events in one pass over the neighbours.

    Both event kinds come from the same row through ``inline`` over a
    two-element array, so the window runs once; the filter is on a separate
    ``keep`` flag, never on the action, because a null action is kept. With
    ``with_order`` the period's ``from_date`` (as ``period_from``) and ``kind``
    (0 start, 1 end) are kept for ordering the log.
    """
    start = F.struct(
        F.col("from_date").alias("action_date"),
        start_action().alias("action"),
        F.lit(0).alias("kind"),
        F.lit(True).alias("keep"),
    )
    end = F.struct(
        F.col("to_date").alias("action_date"),
        F.lit("Cancelled").alias("action"),
        F.lit(1).alias("kind"),
        is_cancelled().alias("keep"),
    )
    both = neighbors.select(
        "user_id",
        "period_id",
        F.col("from_date").alias("period_from"),
        F.inline(F.filter(F.array(start, end), lambda e: e["keep"])),
    )
    cols = EVENT_COLUMNS + (["period_from", "kind"] if with_order else [])
    return both.select(*cols)


def lifecycle_events(periods: DataFrame, ranks: dict[str, int] = PLAN_RANKS) -> DataFrame:
    """Periods with dates -> ``(user_id, period_id, action_date, action)``."""
    return events(with_neighbors(periods, ranks))


def event_log_order():
    """Order of a written event log: user, date, period order, start before end."""
    return [F.col(c).asc() for c in ["user_id", "action_date", "period_from", "period_id", "kind"]]
