"""Jobs over a short-let listings scrape (``listings``).

Every job takes ``(spark, data_dir)`` and reads ``<data_dir>/listings.parquet``
with its stored schema. Re-scraped copies (same ``listing_id``) count once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators import listings as ls
from cartwheel.operators import sketches as sk
from cartwheel.operators.nearby import comparable_prices
from cartwheel.operators.sequence import first_keys
from cartwheel.session import materialize, scratch_path, table_path
from cartwheel.sinks.files import write_csv, write_text
from cartwheel.sources.tables import read_listings, read_table

PRICE_QUANTILES = [0.25, 0.5, 0.75, 0.9, 0.99]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, table_path(data_dir, "listings"))


def _as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scrape with the schema stored in its files, every column unchanged."""
    return read_table(spark, table_path(data_dir, "listings"))


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ls.unique_listings(_raw(spark, data_dir))


def listings_ingest(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load a scrape into a listings table with one row per listing, replacing the earlier load.

    Rows are clustered by ``listing_id`` (range partitioned and sorted), so
    lookups by id skip most files through Parquet min/max statistics. Copies
    are removed within those ranges, so the scrape is shuffled once.
    """
    table_dir = table_dir or scratch_path(spark, "listings-table")
    ranges = _as_stored(spark, data_dir).repartitionByRange("listing_id")
    clustered = ls.unique_listings(ranges).sortWithinPartitions("listing_id")
    clustered.write.mode("overwrite").parquet(table_dir)
    return spark.read.parquet(table_dir)


def listings_load_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` listings with the smallest ``listing_id``, all columns as stored.

    The ids are found first, from the id column alone; only their rows are then
    fetched.
    """
    return ls.unique_listings(first_keys(_as_stored(spark, data_dir), "listing_id", n))


def segment_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings priced above 5000 with a value score of exactly 10.

    The filter runs (and is pushed into the scan) before copies are removed,
    so only matching rows are shuffled.
    """
    matching = ls.luxury_segment(_raw(spark, data_dir))
    return ls.unique_listings(matching).select("listing_id", "price", "review_scores_value", "bathrooms", "bedrooms")


def best_value_capacity_nulls_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity of the first listing when an unknown price sorts before every price."""
    best = ls.best_value(_raw(spark, data_dir), nulls_first=True)
    return best.select("listing_id", "price", ls.capacity_text().alias("accommodates"))


def best_value_capacity_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the capacity of the cheapest, best-rated priced listing as one text line.

    Returns ``(listing_id, accommodates)``; the one-row answer is checkpointed
    so writing it and returning it do not scan the scrape twice.
    """
    output_dir = output_dir or scratch_path(spark, "best-value")
    priced = _raw(spark, data_dir).where(F.col("price").isNotNull())
    best = materialize(ls.best_value(priced).select("listing_id", ls.capacity_text().alias("accommodates")))
    write_text(best.select("accommodates"), output_dir, single_file=True)
    return best


def best_value_per_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest, best-rated listing of every neighbourhood (null is one group) and its capacity."""
    return ls.best_value_per_group(_raw(spark, data_dir), "neighbourhood")


def price_stats_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, priced listings, price range and mean, and mean size per room type."""
    return _listings(spark, data_dir).groupBy("room_type").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.avg("accommodates").alias("avg_accommodates"),
        F.avg("bedrooms").alias("avg_bedrooms"),
    )


def median_price_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median nightly price per room type and neighbourhood.

    ``percentile`` keeps a count per distinct price, so its state is bounded by
    the number of distinct prices in a group, not by the group's size.
    """
    priced = _listings(spark, data_dir).where(F.col("price").isNotNull())
    return priced.groupBy("room_type", "neighbourhood").agg(
        F.count(F.lit(1)).alias("priced"), F.percentile("price", 0.5).alias("median_price")
    )


def price_histogram(spark: SparkSession, data_dir: str, width: float = 100) -> DataFrame:
    """Listings per price band of ``width`` (null prices left out)."""
    priced = _listings(spark, data_dir).where(F.col("price").isNotNull())
    return priced.groupBy(ls.price_band(width).alias("band_start")).agg(F.count(F.lit(1)).alias("listings"))


def host_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, guest capacity and price range for every host."""
    return _listings(spark, data_dir).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("accommodates"), F.lit(0.0)).alias("capacity"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def amenity_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings offer each amenity, and their mean price."""
    offered = _listings(spark, data_dir).select("price", F.explode(F.array_distinct("amenities")).alias("amenity"))
    return offered.where(F.col("amenity").isNotNull()).groupBy("amenity").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("price").alias("avg_price")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles and tail quantiles per room type, within a hundredth of rank."""
    return sk.approx_quantiles(_listings(spark, data_dir), "room_type", "price", PRICE_QUANTILES)


def price_summary_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write lowest price, highest price and listing count as a one-row CSV; return it."""
    output_dir = output_dir or scratch_path(spark, "price-summary")
    summary = _listings(spark, data_dir).agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"), F.count(F.lit(1)).alias("row_count")
    )
    labels = {"min_price": "min price", "max_price": "max price", "row_count": "row count"}
    write_csv(summary.coalesce(1), output_dir, headers=labels)
    schema = T.StructType(
        [
            T.StructField("min_price", T.DoubleType()),
            T.StructField("max_price", T.DoubleType()),
            T.StructField("row_count", T.LongType()),
        ]
    )
    return spark.read.option("header", True).schema(schema).csv(output_dir)


def luxury_room_averages_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write mean bathrooms and bedrooms of luxury, top-value listings as a one-row CSV; return it."""
    output_dir = output_dir or scratch_path(spark, "luxury-averages")
    kept = ls.unique_listings(ls.luxury_segment(_raw(spark, data_dir)))
    averages = kept.agg(F.avg("bathrooms").alias("avg_bathrooms"), F.avg("bedrooms").alias("avg_bedrooms"))
    write_csv(averages.coalesce(1), output_dir)
    schema = T.StructType(
        [T.StructField("avg_bathrooms", T.DoubleType()), T.StructField("avg_bedrooms", T.DoubleType())]
    )
    return spark.read.option("header", True).schema(schema).csv(output_dir)


def comparable_listings(spark: SparkSession, data_dir: str, metres: float = 500.0) -> DataFrame:
    """What comparable listings within ``metres`` charge, next to each listing's own price."""
    return comparable_prices(_listings(spark, data_dir), metres)


# --- learned models ---------------------------------------------------------

CATEGORICAL = ["room_type", "property_type", "neighbourhood"]
NUMERIC = [
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "latitude",
    "longitude",
    "number_of_reviews",
    "review_scores_rating",
    "review_scores_value",
]


def price_model_pipeline(seed: int = 7) -> Pipeline:
    """Gradient-boosted trees on log price from listing features.

    Absolute loss fits the median of log price, which is what the held-out
    error (mean absolute log error) rewards, and resists the few luxury
    outliers.

    Text categories are trimmed and lower-cased before indexing, so spelling
    noise does not split a category; missing numbers get the column median.
    """
    indexers = [StringIndexer(inputCol=f"{c}_key", outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep"
    )
    imputer = Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="median")
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC], outputCol="features"
    )
    gbt = GBTRegressor(
        featuresCol="features", labelCol="log_price", lossType="absolute", maxDepth=4, maxIter=80, seed=seed
    )
    return Pipeline(stages=[*indexers, encoder, imputer, assembler, gbt])


def _model_frame(listings: DataFrame) -> DataFrame:
    keys = {f"{c}_key": F.coalesce(F.nullif(F.lower(F.trim(F.col(c))), F.lit("")), F.lit("unknown")) for c in CATEGORICAL}
    numeric = {c: F.col(c).cast("double") for c in NUMERIC}
    return listings.withColumns({**keys, **numeric, "log_price": F.log(F.col("price"))})


def listing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict nightly price for held-out listings (``listing_id % 5 = 0``) from the others.

    Returns ``(listing_id, predicted_price)`` for every priced held-out listing.
    """
    priced = _model_frame(_listings(spark, data_dir).where(F.col("price") > 0))
    train = priced.where(F.col("listing_id") % 5 != 0)
    test = priced.where(F.col("listing_id") % 5 == 0)
    model = price_model_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select("listing_id", F.exp("prediction").alias("predicted_price"))


def listing_location_clusters(spark: SparkSession, data_dir: str, k: int = 8, seed: int = 7) -> DataFrame:
    """Group listings into ``k`` spatial clusters and summarise price per cluster.

    K-means runs on standardised latitude and longitude. Returns per cluster:
    its centre, listings, priced listings, and minimum, median, mean and
    maximum price.
    """
    listings = _listings(spark, data_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    assembled = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="position").transform(listings)
    scaler = StandardScaler(inputCol="position", outputCol="scaled", withMean=True, withStd=True).fit(assembled)
    scaled = materialize(scaler.transform(assembled).select("listing_id", "latitude", "longitude", "price", "scaled"))
    model = KMeans(featuresCol="scaled", predictionCol="cluster", k=k, seed=seed).fit(scaled)
    clustered = model.transform(scaled)
    return clustered.groupBy(F.col("cluster").cast("int").alias("cluster")).agg(
        F.avg("latitude").alias("center_latitude"),
        F.avg("longitude").alias("center_longitude"),
        F.count(F.lit(1)).alias("listings"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.percentile("price", 0.5).alias("median_price"),
        F.avg("price").alias("avg_price"),
        F.max("price").alias("max_price"),
    )
