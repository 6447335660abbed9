"""Jobs over the plan change log (``plan_changes``), and the churn model.

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/plan_changes.parquet``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.dates import FIRST_MONTH, LAST_MONTH, month_range, month_start, utc_date
from cartwheel.operators import changes as ch
from cartwheel.operators import lifecycle as lc
from cartwheel.operators import sketches as sk
from cartwheel.session import materialize, scratch_path, table_path
from cartwheel.sinks.tables import read_keyed, replace_partitions
from cartwheel.sources.tables import read_plan_catalog, read_plan_changes, read_plan_periods


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.unique_changes(read_plan_changes(spark, table_path(data_dir, "plan_changes")))


def lifecycle_events_from_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribed, Upgraded, Downgraded, Cancelled (or null) for every change that alters the plan."""
    return ch.change_events(ch.kept_changes(_changes(spark, data_dir)))


PERIODS_SCHEMA = "user_id long, change_id long, plan string, from_ts timestamp, to_ts timestamp"


def periods_from_changes(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Type-2 plan periods from the change log, one per ``change_id``, written as a table.

    The whole log is worked through, so the table is replaced: a period whose
    change a late arrival has made redundant does not stay behind.
    """
    table_dir = table_dir or scratch_path(spark, "change-periods")
    periods = ch.change_periods(ch.kept_changes(_changes(spark, data_dir), keep_bucket=True))
    periods.write.mode("overwrite").parquet(table_dir)
    return spark.read.schema(PERIODS_SCHEMA).parquet(table_dir)


ACTIONS = ["Subscribed", "Upgraded", "Downgraded", "Cancelled"]


def restated_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's events per action, as counted at its end and as counted from the whole log.

    A change recorded after its month is missing from ``reported``, and it can
    alter the event of the change after it. All months from 2022-01 to 2024-12
    are present, with 0 where there are no events.
    """
    changes = materialize(_changes(spark, data_dir))
    reported = ch.reported_changes(changes).select("month", ch.change_action().alias("action"), F.lit(1).alias("reported"), F.lit(0).alias("restated"))
    month = month_start(utc_date("changed_at")).alias("month")
    restated = ch.kept_changes(changes).select(month, ch.change_action().alias("action"), F.lit(0).alias("reported"), F.lit(1).alias("restated"))
    counts = reported.unionByName(restated).groupBy("month", "action").agg(F.sum("reported").alias("reported"), F.sum("restated").alias("restated"))
    months = spark.createDataFrame([(m,) for m in month_range(FIRST_MONTH, LAST_MONTH)], "month date")
    cells = months.select("month", F.explode(F.array(*map(F.lit, ACTIONS))).alias("action"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return cells.join(counts, ["month", "action"], "left").select("month", "action", count("reported"), count("restated"))


BILLS_SCHEMA = "user_id long, month date, plan string, share double, amount double"


def monthly_bills(periods: DataFrame, catalog: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Bills for the months ``first`` to ``last`` from periods ``(user_id, plan, from_ts, to_ts)`` and list fees.

    ``share`` is the part of the UTC calendar month spent on the plan, over all
    its stretches. A plan without a fee is not billed; a free one is, with 0.
    """
    start = F.greatest(month_start(utc_date("from_ts")), F.lit(first))
    end = F.least(F.coalesce(month_start(utc_date("to_ts")), F.lit(last)), F.lit(last))
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH")))
    at = lambda day: F.unix_date(day).cast("long") * 86_400_000_000
    begins, ends = at(F.col("month")), at(F.add_months("month", 1))
    spent = F.least(F.coalesce(F.unix_micros("to_ts"), ends), ends) - F.greatest(F.unix_micros("from_ts"), begins)
    stretches = periods.select("user_id", "plan", "from_ts", "to_ts", F.explode(months).alias("month")).withColumn("spent", spent).where("spent > 0")
    time = stretches.groupBy("user_id", "month", "plan").agg((F.sum("spent") / F.first(ends - begins)).alias("share"))
    priced = time.join(catalog.where("monthly_fee is not null").select("plan", "monthly_fee"), "plan")
    return priced.select("user_id", "month", "plan", "share", (F.col("monthly_fee") * F.col("share")).alias("amount"))


def subscriber_bills(
    spark: SparkSession, data_dir: str, table_dir: str | None = None, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH
) -> DataFrame:
    """Bill every subscriber for the months ``first`` to ``last`` by the time spent on each plan.

    Bills are a table by month at ``table_dir``. Billing a month again replaces
    its bills, also when none are left. Returns the table.
    """
    table_dir = table_dir or scratch_path(spark, "bills")
    periods = ch.change_periods(ch.kept_changes(_changes(spark, data_dir), keep_bucket=True))
    bills = monthly_bills(periods, read_plan_catalog(spark, table_path(data_dir, "plan_catalog")), first, last)
    # A row without a user marks each month as billed, so that one without bills is overwritten too.
    billed = spark.createDataFrame([(m,) for m in month_range(first, last)], "month date")
    replace_partitions(bills.unionByName(billed, allowMissingColumns=True), table_dir, "month")
    return read_keyed(spark, table_dir, BILLS_SCHEMA, "user_id")


def approx_distinct_subscribers_by_month(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC calendar month with a change, an estimate of the distinct users who changed plan."""
    raw = read_plan_changes(spark, table_path(data_dir, "plan_changes"))
    return raw.groupBy(F.trunc(utc_date("changed_at"), "month").alias("month")).agg(
        sk.approx_distinct(F.col("user_id"), rsd).cast("long").alias("estimate")
    )


# --- churn ------------------------------------------------------------------

CHURN_FEATURES = [
    "tenure_days",
    "events",
    "subscriptions",
    "upgrades",
    "downgrades",
    "cancellations",
    "days_since_last",
]


def _event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated lifecycle events of both sources: ``(source, user_id, day, action)``."""
    raw_periods = read_plan_periods(spark, table_path(data_dir, "plan_periods"))
    periods = lc.lifecycle_events(lc.valid_periods(lc.current_versions(raw_periods)))
    from_periods = periods.select(
        F.lit("periods").alias("source"), "user_id", F.col("action_date").alias("day"), "action"
    )
    changes = lifecycle_events_from_changes(spark, data_dir)
    from_changes = changes.select(
        F.lit("changes").alias("source"), "user_id", utc_date("action_at").alias("day"), "action"
    )
    return from_periods.unionByName(from_changes)


def _is(action: str):
    return F.col("action") == F.lit(action)


def churn_features(history: DataFrame, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """Per subscriber active on ``cutoff``: history features and whether they cancel within the horizon."""
    c = F.lit(cutoff)
    before = F.col("day") <= c
    per_user = history.where(F.col("day").isNotNull()).groupBy("source", "user_id").agg(
        F.min(F.when(before, F.col("day"))).alias("first_day"),
        F.max(F.when(before, F.struct("day", F.coalesce("action", F.lit("none")).alias("action")))).alias("last"),
        F.count(F.when(before, 1)).alias("events"),
        F.count(F.when(before & _is("Subscribed"), 1)).alias("subscriptions"),
        F.count(F.when(before & _is("Upgraded"), 1)).alias("upgrades"),
        F.count(F.when(before & _is("Downgraded"), 1)).alias("downgrades"),
        F.count(F.when(before & _is("Cancelled"), 1)).alias("cancellations"),
        F.max(
            F.when(_is("Cancelled") & (F.col("day") > c) & (F.col("day") <= F.date_add(c, horizon_days)), 1)
        ).alias("cancels"),
    )
    active = per_user.where(F.col("last").isNotNull() & (F.col("last.action") != "Cancelled"))
    return active.select(
        "source",
        "user_id",
        F.col("last.action").alias("last_action"),
        F.datediff(c, "first_day").cast("double").alias("tenure_days"),
        F.col("events").cast("double"),
        F.col("subscriptions").cast("double"),
        F.col("upgrades").cast("double"),
        F.col("downgrades").cast("double"),
        F.col("cancellations").cast("double"),
        F.datediff(c, "last.day").cast("double").alias("days_since_last"),
        F.coalesce("cancels", F.lit(0)).cast("double").alias("label"),
    )


def churn_pipeline() -> Pipeline:
    """Standardised history features plus source and last action, into a logistic regression."""
    source = StringIndexer(inputCol="source", outputCol="source_ix", handleInvalid="keep")
    last = StringIndexer(inputCol="last_action", outputCol="last_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["source_ix", "last_ix"], outputCols=["source_vec", "last_vec"])
    numeric = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="numeric")
    scaled = StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True)
    features = VectorAssembler(inputCols=["numeric_scaled", "source_vec", "last_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100)
    return Pipeline(stages=[source, last, onehot, numeric, scaled, features, model])


def churn_model(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(2024, 6, 30), horizon_days: int = 90
) -> DataFrame:
    """Score every subscriber active on ``cutoff`` for cancelling within ``horizon_days``.

    Features come only from events on or before the cutoff; the label is a
    Cancelled event in the following ``horizon_days``. The model trains on
    users whose id is not a multiple of 5 and scores everyone; ``held_out``
    marks the users it never saw, for honest evaluation. Returns
    ``(source, user_id, churn_probability, cancelled_within_horizon, held_out)``.
    """
    frame = materialize(churn_features(_event_history(spark, data_dir), cutoff, horizon_days))
    held_out = F.col("user_id") % 5 == 0
    model = churn_pipeline().fit(frame.where(~held_out))
    scored = model.transform(frame)
    return scored.select(
        "source",
        "user_id",
        F.element_at(vector_to_array(F.col("probability")), 2).alias("churn_probability"),
        (F.col("label") > 0).alias("cancelled_within_horizon"),
        held_out.alias("held_out"),
    )
