"""Box-plot summaries of integer scores per group.

Scores take few distinct values, so the summary is computed from a histogram:
(group, value) -> frequency, built with map-side combining.  Quartiles come from
Spark's exact ``percentile`` with the frequency as weight (linear interpolation at
position p(n-1)), and the whiskers from the same histogram rows.  However many rows a
group has, the work after the first aggregation is bounded by its distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def box_summary(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """n, min, quartiles, max, mean, whiskers (1.5 IQR) and outlier count per group.

    NULL values are ignored; groups without values are absent.
    """
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group, value)
        .agg(F.count(F.lit(1)).alias("_freq"))
    )
    w = Window.partitionBy(*group)
    quartiles = F.percentile(
        F.col(value), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_freq")
    ).over(w)
    framed = hist.select(
        *group,
        value,
        "_freq",
        quartiles.alias("_q"),
    )
    iqr = F.col("_q")[2] - F.col("_q")[0]
    low_fence = F.col("_q")[0] - F.lit(1.5) * iqr
    high_fence = F.col("_q")[2] + F.lit(1.5) * iqr
    inside = (F.col(value) >= low_fence) & (F.col(value) <= high_fence)
    v = F.col(value)
    freq = F.col("_freq")
    return framed.groupBy(*group).agg(
        F.sum(freq).alias("n"),
        F.min(v).cast("int").alias("min_pop"),
        F.first(F.col("_q")[0]).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(F.col("_q")[2]).alias("q3"),
        F.max(v).cast("int").alias("max_pop"),
        (F.sum(v.cast("long") * freq) / F.sum(freq)).cast("double").alias("mean_pop"),
        F.min(F.when(inside, v)).cast("int").alias("whisker_low"),
        F.max(F.when(inside, v)).cast("int").alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, freq)), F.lit(0)).cast("long").alias("n_outliers"),
    )
