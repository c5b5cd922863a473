"""Exact order statistics of integer values in groups of any size.

Rows are first counted per value, so the cost per group scales with its distinct values, not with
its row count: `histogram(df, keys, "aqi").groupBy(*keys).agg(median("aqi"))`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and value, with `n_equal`, `n_up_to` (inclusive), `n_in_group`."""
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("n_equal"))
        .withColumns(
            {
                "n_up_to": F.sum("n_equal").over(cumulative_window),
                "n_in_group": F.sum("n_equal").over(group_window),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to the smallest value whose cumulative share reaches `percent`."""
    return F.min(
        when(col("n_up_to") * 100 >= col("n_in_group") * percent, col(value_col))
    )


def median(value_col: str, window: WindowSpec | None = None) -> Column:
    """Return a histogram's middle value (or the mean of two), as an aggregate or over `window`."""
    lower = percentile(value_col, 50)
    upper = F.min(when(col("n_up_to") * 2 > col("n_in_group"), col(value_col)))
    if window is not None:
        lower = lower.over(window)
        upper = upper.over(window)
    return lower / 2 + upper / 2
