"""Forecasts of chart scores and chart stays, fitted with Spark aggregates."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitwave.config import POPULARITY_CEILING, POPULARITY_FLOOR

#: Days by which a pair's own mean is pulled towards the mean of its market.
PRIOR_DAYS = 3
RIDGE = 1e-6
#: How far ahead chart stays are forecast.
DAYS_AHEAD = 7


def _signals() -> list[Column]:
    """What is known of an artist in a market before a day."""
    own = (F.col("total") + PRIOR_DAYS * F.col("market_mean")) / (F.col("n") + PRIOR_DAYS)
    return [F.lit(1.0), F.col("last"), own, F.col("market_mean")]


def _least_squares(rows: DataFrame, signals: list[Column], target: Column) -> list[float] | None:
    """Weights of the signals, the first of which is 1; the normal equations are sums over all rows."""
    size = len(signals)
    products = [F.sum(a * b) for a in signals for b in [*signals, target]]
    sums = rows.agg(*products).first()
    if sums[0] is None:
        return None
    table = np.array(list(sums), float).reshape(size, size + 1)
    left = table[:, :size] / table[0, 0]
    return np.linalg.solve(left + RIDGE * np.eye(size), table[:, size] / table[0, 0]).tolist()


def artist_score_forecast(stats: DataFrame, as_of: dt.date) -> DataFrame:
    """Expected mean score on ``as_of`` of every artist and market with an earlier score.

    ``stats`` are daily artist statistics; only days before ``as_of`` are used.  The forecast
    weighs the last score, the artist's own mean and the market's mean.  The weights are
    those that would have forecast each earlier day best from the days before it.
    """
    past = stats.where((F.col("fetch_date") < F.lit(as_of)) & F.col("avg_popularity").isNotNull())
    daily = past.select("country", "artist_name", "fetch_date", "avg_popularity", F.col("avg_popularity").cast("double").alias("score"))
    market = daily.groupBy("country").agg(F.avg("score").alias("market_mean"))
    series = Window.partitionBy("country", "artist_name").orderBy("fetch_date")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    history = daily.join(market, "country").withColumns({
        "last": F.lag("score").over(series), "total": F.sum("score").over(earlier), "n": F.count("score").over(earlier),
    })
    weights = _least_squares(history.where(F.col("n") > 0), _signals(), F.col("score")) or [0.0, 0.0, 1.0, 0.0]
    now = daily.groupBy("country", "artist_name").agg(
        F.max_by("avg_popularity", "fetch_date").alias("last_score"), F.sum("score").alias("total"), F.count("*").alias("n")
    )
    known = now.join(market, "country").withColumn("last", F.col("last_score").cast("double"))
    expected = sum((w * s for w, s in zip(weights, _signals(), strict=True)), F.lit(0.0))
    bounded = F.greatest(F.lit(float(POPULARITY_FLOOR)), F.least(F.lit(float(POPULARITY_CEILING)), expected))
    return known.select("country", "artist_name", "last_score", bounded.alias("forecast"))


def _stay_signals() -> list[Column]:
    """What is known of a charted track on a day: its share of the market's latest charts, and its reach."""
    week = F.col("own_week") / F.greatest("market_week", F.lit(1))
    month = F.col("own_month") / F.greatest("market_month", F.lit(1))
    return [F.lit(1.0), week, week * week, month, F.col("reach").cast("double")]


def chart_stay_forecast(staging: DataFrame, as_of: dt.date) -> DataFrame:
    """How likely each track charted a week before ``as_of`` is on the same market's chart on ``as_of``.

    Only rows up to a week before ``as_of`` are read.  The weights are those that would have
    told best, for each earlier day, which tracks stayed; days whose market has no chart a week
    later teach nothing.  Without any such day, the chance is the track's share of the charts of
    the week before.
    """
    start = as_of - dt.timedelta(days=DAYS_AHEAD)
    past = staging.where(F.col("fetch_date") <= F.lit(start))
    day = F.unix_date("fetch_date")
    charted = past.select("country", "track_id", "fetch_date").distinct()
    charts = charted.select("country", "fetch_date").distinct()
    reach = charted.groupBy("track_id", "fetch_date").agg(F.count("*").alias("markets"))
    present = charts.groupBy("fetch_date").agg(F.count("*").alias("all_markets"))

    def seen(rows: DataFrame, prefix: str, *key: str) -> DataFrame:
        """Rows of the same key in the week and the four weeks before, and a week later."""
        near = Window.partitionBy(*key).orderBy(day)
        spans = {"week": (-7, -1), "month": (-28, -1), "later": (DAYS_AHEAD, DAYS_AHEAD)}
        return rows.withColumns({f"{prefix}_{name}": F.count("*").over(near.rangeBetween(*span)) for name, span in spans.items()})

    history = seen(charted, "own", "country", "track_id").join(seen(charts, "market", "country"), ["country", "fetch_date"])
    history = history.join(reach, ["track_id", "fetch_date"]).join(present, "fetch_date").withColumn("reach", F.col("markets") / F.col("all_markets"))
    signals = _stay_signals()
    weights = _least_squares(history.where(F.col("market_later") > 0), signals, F.col("own_later")) or [0.0, 1.0, 0.0, 0.0, 0.0]
    chance = sum((w * s for w, s in zip(weights, signals, strict=True)), F.lit(0.0))
    now = history.where(F.col("fetch_date") == F.lit(start))
    now = now.select("country", "track_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("stay_chance"))
    rows = past.where(F.col("fetch_date") == F.lit(start)).select("country", "track_id", "track_name", "artist_name")
    return rows.join(now, ["country", "track_id"])
