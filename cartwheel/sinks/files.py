"""CSV and text report writers.

Writers replace earlier output. By default they write in parallel, one part
file per task; ``single_file=True`` funnels the (already ordered) rows into one
part file, which is what a human-facing report needs and costs one task for the
last stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.session import materialize


def _single(df: DataFrame, order: Sequence[Column | str] | None) -> DataFrame:
    """Rows funnelled into one partition, in ``order`` when given.

    The sort runs in parallel over range partitions and is checkpointed; the
    one remaining task only streams the sorted ranges, in order, into the file.
    """
    if not order:
        return df.coalesce(1)
    return materialize(df.orderBy(*order)).coalesce(1)


def write_csv(
    df: DataFrame,
    path: str,
    headers: Mapping[str, str] | None = None,
    single_file: bool = False,
    order: Sequence[Column | str] | None = None,
    keep: Sequence[str] | None = None,
) -> None:
    """CSV with a header row; ``headers`` maps column names to printed labels.

    ``order`` may use columns that are not written; ``keep`` names the
    written ones (all columns by default). Leading and trailing spaces in
    values are kept (Spark trims them by default).
    """
    if single_file:
        df = _single(df, order)
    elif order:
        df = df.sortWithinPartitions(*order)
    out = df.select(*[F.col(c).alias((headers or {}).get(c, c)) for c in (keep or df.columns)])
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .csv(path)
    )


def write_text(df: DataFrame, path: str, single_file: bool = False, order: Sequence[Column | str] | None = None) -> None:
    """One unheaded line per row of a one-column DataFrame (cast to text)."""
    (col,) = df.columns
    out = df.select(F.col(col).cast("string").alias("value"))
    if single_file:
        out = _single(out, order)
    out.write.mode("overwrite").text(path)


def format_lines(df: DataFrame, template: str, columns: Sequence[str]) -> DataFrame:
    """One ``value`` line per row from a printf template; quotes are not escaped."""
    return df.select(F.format_string(template, *[F.col(c) for c in columns]).alias("value"))


def write_lines(
    df: DataFrame,
    path: str,
    template: str,
    columns: Sequence[str],
    single_file: bool = False,
    order: Sequence[Column | str] | None = None,
) -> None:
    """Format each row with ``template`` and write the lines as UTF-8 text."""
    if single_file:
        df = _single(df, order)
    format_lines(df, template, columns).write.mode("overwrite").text(path)
