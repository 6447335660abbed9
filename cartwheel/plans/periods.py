"""Jobs over the subscription period export (``plan_periods``).

Every job takes ``(spark, data_dir)``, reads ``<data_dir>/plan_periods.parquet``
(and the plan catalogue where needed), and returns a DataFrame without
collecting it. Jobs that write take an optional output folder; by default
they write under the session's shared folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.dates import FIRST_MONTH, LAST_MONTH, first_month_on_or_after, month_range, month_start, utc_date
from cartwheel.functions.ranks import plan_rank
from cartwheel.operators import lifecycle as lc
from cartwheel.operators.sequence import carry_forward
from cartwheel.session import materialize, scratch_path, table_path
from cartwheel.sinks.files import write_csv
from cartwheel.sinks.tables import hash_bucket, merge_latest, read_keyed, table_buckets
from cartwheel.sources.tables import read_plan_catalog, read_plan_periods

PERIOD_BUCKETS = 64


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_plan_periods(spark, table_path(data_dir, "plan_periods"))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.current_versions(_raw(spark, data_dir))


def _periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return lc.valid_periods(_current(spark, data_dir))


def _classified(spark: SparkSession, data_dir: str, **neighbors) -> DataFrame:
    return lc.classified(lc.with_neighbors(_periods(spark, data_dir), **neighbors))


def current_periods(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert every period version into a periods table keyed by ``period_id``.

    The later ``updated_at`` wins; replaying the same versions, in any
    batches or order, leaves the table unchanged. Returns the table.
    """
    table_dir = table_dir or scratch_path(spark, "periods")
    upsert_periods(spark, _raw(spark, data_dir), table_dir)
    return read_periods_table(spark, table_dir)


def upsert_periods(spark: SparkSession, versions: DataFrame, table_dir: str, bucket_by: str = "period_id") -> None:
    """Merge period versions into the table at ``table_dir`` (latest ``updated_at`` wins).

    The table is partitioned by a hash bucket of ``bucket_by``; bucketing by
    ``user_id`` keeps all periods of a user in one bucket, so per-user
    recomputation reads only the buckets of the users it touches.
    """
    batch = versions.withColumn("bucket", hash_bucket(bucket_by, table_buckets(spark, PERIOD_BUCKETS)))
    merge_latest(spark, table_dir, batch, key=["period_id"], version=["updated_at"], partition_by="bucket")


PERIODS_TABLE = "period_id long, user_id long, from_date string, to_date string, plan string, updated_at timestamp"


def read_periods_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_keyed(spark, table_dir, PERIODS_TABLE, "period_id")


def period_date_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current periods whose days parse, with ``from_date``/``to_date`` as dates."""
    return _periods(spark, data_dir)


def period_quarantine(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write current periods whose day text does not parse to a quarantine folder; return them."""
    quarantine_dir = quarantine_dir or scratch_path(spark, "period-quarantine")
    lc.quarantined_periods(_current(spark, data_dir)).write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.parquet(quarantine_dir)


def plan_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid current period's plan and its tier rank (null when unranked)."""
    return _periods(spark, data_dir).select("period_id", "plan", plan_rank("plan").alias("plan_rank"))


def period_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period with the previous period's end and rank and the next period's start."""
    nb = lc.with_neighbors(_periods(spark, data_dir))
    return nb.select(
        "period_id",
        "user_id",
        "from_date",
        "to_date",
        "plan_rank",
        "prev_to_date",
        F.col("prev_plan_rank").alias("prev_rank"),
        "next_from_date",
    )


def lifecycle_start_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One start event per period: Subscribed, Upgraded, Downgraded or null."""
    return lc.start_events(lc.with_neighbors(_periods(spark, data_dir)))


def lifecycle_end_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancelled events of periods that no later period continues."""
    return lc.end_events(lc.with_neighbors(_periods(spark, data_dir)))


def lifecycle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full dated event log of subscriptions, upgrades, downgrades and cancellations."""
    return lc.lifecycle_events(_periods(spark, data_dir))


def lifecycle_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log as the union of the start branch and the Cancelled branch."""
    return lc.union_events(lc.with_neighbors(_periods(spark, data_dir)))


def subscription_lifecycle_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the event log as one CSV file and quarantine unparseable periods.

    Writes ``<output_dir>/events`` (header ``UserID,ActionDate,Action``, rows by
    user, date, period order, start before end) and
    ``<output_dir>/quarantine``. Returns the event log with period ids.
    """
    output_dir = output_dir or scratch_path(spark, "lifecycle-report")
    parsed = materialize(lc.with_parsed_days(_current(spark, data_dir)))
    parsed.where(~F.col("valid")).select("period_id", "user_id", "from_date", "to_date").write.mode(
        "overwrite"
    ).parquet(f"{output_dir}/quarantine")
    periods = parsed.where("valid").select(
        "period_id", "user_id", F.col("from_day").alias("from_date"), F.col("to_day").alias("to_date"), "plan"
    )
    log = materialize(lc.events(lc.with_neighbors(periods), with_order=True))
    write_event_log_csv(log, f"{output_dir}/events")
    return log.select(*lc.EVENT_COLUMNS)


def write_event_log_csv(log: DataFrame, path: str) -> None:
    """One CSV part file, header ``UserID,ActionDate,Action``, in event-log order.

    The sort runs in parallel over range partitions (a hot user's events are
    spread over several ranges); only writing the sorted ranges into the
    single file is one task.
    """
    write_csv(
        log.select("user_id", "action_date", "action", "period_from", "period_id", "kind"),
        path,
        single_file=True,
        order=lc.event_log_order(),
        headers={"user_id": "UserID", "action_date": "ActionDate", "action": "Action"},
        keep=["user_id", "action_date", "action"],
    )


def plans_as_of(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Every subscriber's periods active on ``day`` (start on or before it, end null or on or after it)."""
    p = _periods(spark, data_dir)
    d = F.lit(day)
    active = (F.col("from_date") <= d) & (F.col("to_date").isNull() | (F.col("to_date") >= d))
    return p.where(active).select("user_id", "period_id", "plan", "from_date", "to_date")


def days_to_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every Upgraded start, the days since its subscription's Subscribed start."""
    cls = _classified(spark, data_dir, keep_bucket=True)
    subscribed_from = F.when(F.col("start_action") == "Subscribed", F.col("from_date"))
    carried = carry_forward(cls, "user_id", ["from_date", "period_id"], None, subscribed_from, "subscribed_on")
    return carried.where(F.col("start_action") == "Upgraded").select(
        "user_id",
        "period_id",
        "subscribed_on",
        F.col("from_date").alias("upgraded_on"),
        F.datediff("from_date", "subscribed_on").cast("int").alias("days"),
    )


def _spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of :func:`subscription_spells` with ``first_plan``, the first period's plan."""
    cls = _classified(spark, data_dir, keep_bucket=True)
    spell_start = F.when(F.col("start_action") == "Subscribed", F.col("period_id"))
    spelled = carry_forward(cls, "user_id", ["from_date", "period_id"], None, spell_start, "spell")
    spells = spelled.groupBy("user_id", "spell").agg(
        F.min(F.struct("from_date", "period_id", "plan")).alias("first"),
        F.count(F.lit(1)).cast("int").alias("periods"),
        F.sum(F.when(F.col("start_action") == "Upgraded", 1).otherwise(0)).cast("int").alias("upgrades"),
        F.sum(F.when(F.col("start_action") == "Downgraded", 1).otherwise(0)).cast("int").alias("downgrades"),
        F.max(F.struct("from_date", "period_id", "plan", "cancelled", "to_date")).alias("last"),
    )
    return spells.select(
        "user_id",
        F.col("first.period_id").alias("first_period_id"),
        F.col("first.from_date").alias("started_on"),
        "periods",
        "upgrades",
        "downgrades",
        F.col("last.plan").alias("last_plan"),
        F.when(F.col("last.cancelled"), F.col("last.to_date")).alias("ended_on"),
        F.col("first.plan").alias("first_plan"),
    )


def subscription_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per continuous subscription, from its Subscribed start to before the next one."""
    return _spells(spark, data_dir).drop("first_plan")


def survival_by_plan(subscriptions: DataFrame) -> DataFrame:
    """Kaplan-Meier survival of ``(plan, days, ended)``, at every number of days after which one ended.

    Those that have not ended count as at risk for as long as they were seen.
    Subscriptions are counted per plan and day first, so the running sums see at
    most one row per day, however many subscriptions there are.
    """
    ended = F.count(F.when(F.col("ended"), 1)).alias("cancelled")
    daily = subscriptions.groupBy("plan", "days").agg(F.count(F.lit(1)).alias("seen"), ended)
    longest_first = Window.partitionBy("plan").orderBy(F.col("days").desc())
    at_risk = daily.withColumn("at_risk", F.sum("seen").over(longest_first))
    so_far = Window.partitionBy("plan").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(so_far)
    return at_risk.withColumn("survival", survival).where("cancelled > 0").select("plan", "days", "at_risk", "cancelled", "survival")


def time_to_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long subscriptions last before they are cancelled, by the plan they start on.

    The export's last update is the day on which everything was last seen: a
    subscription that has no end by then was still open, and lasts until then.
    """
    spells = _spells(spark, data_dir)
    seen = _raw(spark, data_dir).agg(utc_date(F.max("updated_at")).alias("day")).scalar()
    dated = spells.select(F.col("first_plan").alias("plan"), "started_on", "ended_on", seen.alias("seen"))
    ended = F.coalesce(F.col("ended_on") <= F.col("seen"), F.lit(False))
    lasted = F.datediff(F.when(ended, F.col("ended_on")).otherwise(F.col("seen")), "started_on").cast("int")
    return survival_by_plan(dated.select("plan", lasted.alias("days"), ended.alias("ended")).where("days >= 0"))


def plan_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of plan-to-plan switches between continuous periods, plan text exact."""
    cls = _classified(spark, data_dir, also=["plan"])
    switches = cls.where(F.col("start_action").isNull() | (F.col("start_action") != "Subscribed"))
    return switches.groupBy(F.col("prev_plan").alias("from_plan"), F.col("plan").alias("to_plan")).agg(
        F.count(F.lit(1)).alias("transitions")
    )


def monthly_lifecycle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle events per calendar month and action (null action its own group)."""
    ev = lifecycle_events(spark, data_dir)
    return ev.groupBy(F.trunc("action_date", "month").alias("month"), "action").agg(
        F.count(F.lit(1)).alias("events")
    )


def _active_months(periods: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """One row per period and month start (``first``..``last``) on which the period is active.

    A period is active on M when it starts on or before M and is open or ends
    on or after M. The months are generated per row with ``sequence``, so
    no join and no shuffle is needed; each period yields at most the number of
    months in the range.
    """
    lo = F.greatest(first_month_on_or_after("from_date"), F.lit(first))
    hi = F.least(F.coalesce(F.trunc("to_date", "month"), F.lit(last)), F.lit(last))
    months = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array().cast("array<date>"))
    return periods.select("*", F.explode(months).alias("month"))


def _month_number(month: Column) -> Column:
    """Months since ``FIRST_MONTH``."""
    return (F.year(month) - FIRST_MONTH.year) * 12 + F.month(month) - FIRST_MONTH.month


def subscriber_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the subscribers who first subscribed in a month, how many are active on each later month's first day.

    A subscriber's active months are the bits of one number, put together from
    their periods with ``bit_or``. So each subscriber is one row however many
    periods they have, and those with equal months are counted together.
    Cohorts go from 2022-01 to 2024-11, months to 2024-12.
    """
    periods = _periods(spark, data_dir)
    first = F.greatest(first_month_on_or_after("from_date"), F.lit(FIRST_MONTH))
    last = F.least(F.coalesce(month_start("to_date"), F.lit(LAST_MONTH)), F.lit(LAST_MONTH))
    shifted = lambda value, by: F.call_function("shiftleft", value, by)
    one = F.lit(1).cast("long")
    months = F.greatest(_month_number(last) - _month_number(first) + 1, F.lit(0))
    bits = F.when(months > 0, shifted(shifted(one, months) - 1, _month_number(first))).otherwise(F.lit(0))
    users = periods.groupBy("user_id").agg(month_start(F.min("from_date")).alias("cohort"), F.bit_or(bits).alias("active"))
    alike = users.where(F.col("cohort").between(FIRST_MONTH, F.add_months(F.lit(LAST_MONTH), -1))).groupBy("cohort", "active").agg(F.count(F.lit(1)).alias("users"))

    later = F.sequence(F.add_months("cohort", 1), F.lit(LAST_MONTH), F.expr("INTERVAL 1 MONTH"))
    dated = alike.withColumn("month", F.explode(later))
    active = F.call_function("shiftright", F.col("active"), _month_number(F.col("month"))).bitwiseAND(F.lit(1))
    counts = dated.groupBy("cohort", "month").agg(F.sum("users").alias("subscribers"), F.sum(F.col("users") * active).alias("retained"))
    return counts.withColumn("retention", F.col("retained") / F.col("subscribers"))


def active_subscribers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers with an active period on each month start, per plan text."""
    active = _active_months(_periods(spark, data_dir))
    return active.groupBy("month", "plan").agg(F.count_distinct("user_id").alias("subscribers"))


def monthly_plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fees of the periods active on each month start, all 36 months present.

    Active periods are counted per (month, plan) first, so the join with the
    catalogue sees one row per month and plan, and fees are summed as exact
    decimals (order-independent) before the final cast to double.
    """
    per_plan = _active_months(_periods(spark, data_dir)).groupBy("month", "plan").agg(
        F.count(F.lit(1)).alias("n")
    )
    catalog = read_plan_catalog(spark, table_path(data_dir, "plan_catalog")).select(
        "plan", F.col("monthly_fee").cast("decimal(18,2)").alias("fee")
    )
    priced = per_plan.join(catalog, "plan")
    totals = priced.groupBy("month").agg(
        F.sum("n").alias("active_periods"), F.sum(F.col("n") * F.col("fee")).alias("revenue")
    )
    months = spark.createDataFrame([(m,) for m in month_range(FIRST_MONTH, LAST_MONTH)], "month date")
    return months.join(totals, "month", "left").select(
        "month",
        F.coalesce("active_periods", F.lit(0)).cast("long").alias("active_periods"),
        F.coalesce("revenue", F.lit(0)).cast("double").alias("revenue"),
    )


def monthly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancellations in each month over the subscribers active at its start, all 36 months.

    ``subscribers`` counts distinct users with an active period on the first
    day of the month, ``cancellations`` the Cancelled events dated in the
    month, and ``churn_rate`` their ratio (null when nobody was active).
    """
    periods = _periods(spark, data_dir)
    active = _active_months(periods).groupBy("month").agg(F.count_distinct("user_id").alias("subscribers"))
    cancelled = (
        lc.end_events(lc.with_neighbors(periods))
        .groupBy(F.trunc("action_date", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("cancellations"))
    )
    months = spark.createDataFrame([(m,) for m in month_range(FIRST_MONTH, LAST_MONTH)], "month date")
    joined = months.join(active, "month", "left").join(cancelled, "month", "left")
    subscribers = F.coalesce("subscribers", F.lit(0)).cast("long")
    cancellations = F.coalesce("cancellations", F.lit(0)).cast("long")
    return joined.select(
        "month",
        subscribers.alias("subscribers"),
        cancellations.alias("cancellations"),
        F.when(subscribers > 0, cancellations / subscribers).alias("churn_rate"),
    )


def overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods starting before the previous period of the same user has ended."""
    nb = lc.with_neighbors(_periods(spark, data_dir), also=["period_id"])
    overlap = F.col("has_prev") & (F.col("prev_to_date").isNull() | (F.col("prev_to_date") > F.col("from_date")))
    nested = F.col("prev_to_date").isNull() | (
        F.col("to_date").isNotNull() & (F.col("prev_to_date") >= F.col("to_date"))
    )
    return nb.where(overlap).select(
        "user_id", "period_id", "from_date", "prev_period_id", "prev_to_date", nested.alias("nested")
    )


def winbacks_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed starts of users who had an earlier period, per month."""
    cls = _classified(spark, data_dir)
    back = cls.where((F.col("start_action") == "Subscribed") & F.col("has_prev"))
    per_user = back.groupBy(F.trunc("from_date", "month").alias("month"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("month").agg(F.sum("n").alias("winbacks"), F.count(F.lit(1)).alias("users"))


def user_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's last lifecycle event and whether it leaves them subscribed."""
    log = lc.events(lc.with_neighbors(_periods(spark, data_dir)), with_order=True)
    last = log.groupBy("user_id").agg(
        F.max(F.struct("action_date", "period_from", "period_id", "kind", "action")).alias("last")
    )
    action = F.col("last.action")
    return last.select(
        "user_id",
        action.alias("last_action"),
        F.col("last.action_date").alias("last_action_date"),
        (action.isNull() | (action != "Cancelled")).alias("active"),
    )
