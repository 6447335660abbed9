"""CSV files as delivered: headerless, ragged, quoted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.csv_fields import csv_fields, field_values, is_well_quoted, non_empty


# What a column's values must all look like for it to get a type other than string.
TYPES = {"int": r"^-?\d{1,9}$", "bigint": r"^-?\d{1,18}$", "double": r"^-?\d+(\.\d+)?([eE][+-]?\d{1,2})?$"}


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV with inferred column types (``_c0``, ``_c1``, ...).

    There are as many columns as the widest line has fields; shorter lines end
    in nulls. A column gets the first of ``TYPES`` that fits all its values, so
    ``007`` reads as ``7`` in a column of numbers. Use :func:`read_ragged_csv`
    when every field must survive as text.
    """
    raw = csv_fields("value")
    values = F.when(is_well_quoted("value", raw), field_values(raw)).otherwise(F.split("value", ","))
    cells = spark.read.option("lineSep", "\n").text(path).select(F.posexplode(values).alias("pos", "cell")).where("cell <> ''")
    fits = cells.groupBy("pos").agg(*(F.bool_and(F.col("cell").rlike(p)).alias(t) for t, p in TYPES.items())).collect()
    types = {r["pos"]: next((t for t in TYPES if r[t]), "string") for r in fits}
    width = max(types, default=0) + 1
    width = max(types, default=0) + 1
    width = max(types, default=0) + 1
    schema = ", ".join(f"_c{k} {types.get(k, 'string')}" for k in range(width))
    lines = spark.read.text(path).where("value <> ''")
    # The parser raises an error inside for every field that a line lacks, so short lines get their empty fields first.
    missing = F.when(is_well_quoted("value", raw), F.repeat(F.lit(","), F.lit(width) - F.size(raw)))
    full = F.concat("value", F.coalesce(missing, F.lit("")))
    options = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    others = [c for c in lines.columns if c != "value"]
    return lines.select(F.from_csv(full, schema, options).alias("row"), *others).select("row.*", *others)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line``: the raw lines of text files, as the basket parser takes them."""
    return spark.read.text(path).select(F.col("value").alias("line"))


def read_ragged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every line of headerless CSV text files as an array of text fields.

    Returns any partition columns of the folder, then ``(line, items,
    n_fields, well_quoted)``: ``items`` are the
    non-empty unquoted fields in order, ``n_fields`` counts all fields, and
    ``well_quoted`` is false for a stray or unclosed quote. No width is
    guessed, so no field is dropped however long the line.
    """
    text = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    others = [c for c in text.columns if c != "line"]
    fields = text.withColumn("_fields", csv_fields("line"))
    return fields.select(
        *others,
        "line",
        non_empty(field_values("_fields")).alias("items"),
        F.size("_fields").alias("n_fields"),
        is_well_quoted("line", "_fields").alias("well_quoted"),
    )
