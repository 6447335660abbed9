"""Parquet readers for the basket, listing and subscription tables.

Each reader passes an explicit schema, so no job depends on inference and a
drifted file fails at the scan instead of deep inside a query. Paths may be a
file, a folder or a glob; Catalyst pushes filters and column pruning into the
scan either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BASKET_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("business_date", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("neighbourhood", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("accommodates", T.DoubleType()),
        T.StructField("bathrooms", T.DoubleType()),
        T.StructField("bedrooms", T.DoubleType()),
        T.StructField("beds", T.DoubleType()),
        T.StructField("amenities", T.ArrayType(T.StringType())),
        T.StructField("price", T.DoubleType()),
        T.StructField("number_of_reviews", T.IntegerType()),
        T.StructField("review_scores_rating", T.DoubleType()),
        T.StructField("review_scores_value", T.DoubleType()),
        T.StructField("last_review", T.DateType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

PLAN_PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("from_date", T.StringType()),
        T.StructField("to_date", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

PLAN_CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("plan", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

PLAN_CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("plan", T.StringType()),
        T.StructField("tier_rank", T.IntegerType()),
        T.StructField("monthly_fee", T.DoubleType()),
        T.StructField("launched_on", T.DateType()),
    ]
)

ONLINE_BASKETS_SCHEMA = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("shopper_id", T.LongType()),
        T.StructField("ordered_at", T.TimestampType()),
        T.StructField("items", T.ArrayType(T.StringType())),
    ]
)

SHOP_SEARCHES_SCHEMA = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("searched_at", T.TimestampType()),
        T.StructField("typed", T.StringType()),
    ]
)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with its stored schema unless one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_basket_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, BASKET_LINES_SCHEMA)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, LISTINGS_SCHEMA)


def read_plan_periods(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PLAN_PERIODS_SCHEMA)


def read_plan_changes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PLAN_CHANGES_SCHEMA)


def read_plan_catalog(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PLAN_CATALOG_SCHEMA)


def read_online_baskets(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ONLINE_BASKETS_SCHEMA)


def read_shop_searches(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SHOP_SEARCHES_SCHEMA)
