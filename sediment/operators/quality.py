"""Daily summaries of forecast deliveries that can be merged over any number of days.

Distinct points are kept as a theta sketch and values as a KLL sketch, so that a window of many
days needs the stored summaries and none of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sediment.functions.temporal import utc_date
from sediment.operators.forecasts import valid_value

#: Distinct counts are exact below 2 ** POINT_BITS points and within about 2% above.
POINT_BITS = 14
#: Size of the value sketches: ranks are off by about 0.3% of the values.
VALUE_ITEMS = 1000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def day_summaries(silver: DataFrame) -> DataFrame:
    """One row per parameter and UTC landing day: rows, missing values, and sketches of the points
    and of the values that are neither null nor NaN."""
    point = F.concat_ws(":", F.col("point_id").cast("string"),
                        F.coalesce(F.col("point_type_id").cast("string"), F.lit("none")))
    value = F.when(valid_value("value"), F.col("value"))
    return silver.groupBy("parameter_code", utc_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(value.isNull()).alias("missing_values"),
        F.theta_sketch_agg(point, POINT_BITS).alias("points"),
        F.kll_sketch_agg_double(value, VALUE_ITEMS).alias("values"))


def quality_trend(summaries: DataFrame, days: int = 30) -> DataFrame:
    """For each parameter and day with a summary: the ``days`` days that end with it, as one.

    Quantiles are null where all values are missing.
    """
    recent = (Window.partitionBy("parameter_code").orderBy(F.unix_date("day"))
              .rangeBetween(1 - days, Window.currentRow))
    merged = summaries.select(
        "parameter_code", "day",
        F.sum("row_count").over(recent).alias("row_count"),
        F.sum("missing_values").over(recent).alias("missing_values"),
        F.theta_union_agg("points", POINT_BITS).over(recent).alias("points"),
        F.kll_merge_agg_double("values", VALUE_ITEMS).over(recent).alias("values"))

    def quantile(rank: float) -> Column:
        return F.when(F.col("row_count") > F.col("missing_values"),
                      F.kll_sketch_get_quantile_double("values", F.lit(rank)))

    return merged.select(
        "parameter_code", "day", "row_count", "missing_values",
        F.theta_sketch_estimate("points").alias("approx_points"),
        *[quantile(rank).alias(name) for name, rank in QUANTILES.items()])
