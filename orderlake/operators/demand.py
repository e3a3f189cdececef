"""Forecast of how much each product category will sell.

The monthly number of all order lines is extended into the future, and every
category gets its recent share of it. How far back to look, for the whole and for
the shares, is learned: past months are forecast from the months before
them in several ways, and the way with the smallest error is used.
"""

from __future__ import annotations

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.kpis import explode_items
from orderlake.session import checkpoint_root, empty_frame

SHARE_MONTHS = (3, 6, 12, 1200)  # the last one stands for all months
TREND_MONTHS = (12, 24, 1200)
TRIALS = 4  # how many past periods are forecast to compare the ways


def _month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def expected_totals(totals: np.ndarray, months: int, horizon: int) -> np.ndarray:
    """The straight line through the last ``months`` totals, extended, never below 0."""
    recent = totals[-months:]
    slope, level = np.polyfit(np.arange(len(recent)), recent, 1) if len(recent) > 2 else (0.0, recent.mean())
    return np.maximum(level + slope * (len(recent) + np.arange(horizon)), 0)


def forecast_category_demand(docs: DataFrame, first_month: str = "2023-04", horizon: int = 3) -> DataFrame:
    """Expected and actual order lines per category for ``horizon`` months.

    Learned only from orders placed before ``first_month`` (yyyy-MM); a category
    without a line before it has no row. ``actual`` is 0 where nothing was sold.
    """
    year, month = map(int, first_month.split("-"))
    start = year * 12 + month - 1
    checkpoint_root(docs.sparkSession)
    lines = explode_items(docs, "product_category", month=_month_number(F.col("order.purchase_timestamp")))
    monthly = (
        lines.where(F.col("month") < start + horizon)
        .groupBy("product_category", "month")
        .agg(F.count(F.lit(1)).alias("lines"))
        .checkpoint()
    )
    sold = {r["month"]: r["n"] for r in monthly.where(F.col("month") < start).groupBy("month").agg(F.sum("lines").alias("n")).collect()}
    if not sold:
        return empty_frame(docs.sparkSession, "product_category string, month string, forecast double, actual bigint")
    earliest = min(sold)
    totals = np.array([sold.get(m, 0) for m in range(earliest, start)], float)

    sums: dict[str, str] = {}

    def lines_between(since: int, until: int) -> str:
        """Name of the column with a category's lines of some months, in ``sold_by`` below."""
        name = f"from_{since}_to_{until}"
        sums[name] = f"coalesce(sum(lines) filter (where month >= {since} and month < {until}), 0) as {name}"
        return name

    def forecasts(at: int, share: int, trend: int) -> list[str]:
        """A category's forecast for the months from ``at`` on, as SQL over ``sold_by``."""
        known = totals[: at - earliest]
        recent = known[-share:].sum()
        scale = expected_totals(known, trend, horizon) / recent if recent else np.zeros(horizon)
        return [f"{lines_between(at - share, at)} * {float(s)!r}D" for s in scale]

    ways = list(product(SHARE_MONTHS, TREND_MONTHS))
    trials = [at for at in range(start - horizon, start - TRIALS * horizon - 1, -horizon) if at - earliest >= 3]
    errors = [
        " + ".join(
            f"power({f} - {lines_between(at + i, at + i + 1)}, 2)"
            for at in trials for i, f in enumerate(forecasts(at, *way))
        )
        for way in ways
    ]
    futures = [forecasts(start, *way) for way in ways]
    actual = [lines_between(start + i, start + i + 1) for i in range(horizon)]
    sold_by = monthly.groupBy("product_category").agg(F.min("month").alias("since"), *map(F.expr, sums.values()))
    best = futures[-1]
    if trials:
        best = futures[int(np.argmin(sold_by.selectExpr(*[f"sum({e})" for e in errors]).first()))]
    rows = [
        F.struct(
            F.lit(f"{(start + i) // 12:04}-{(start + i) % 12 + 1:02}").alias("month"),
            F.expr(best[i]).alias("forecast"),
            F.col(actual[i]).alias("actual"),
        )
        for i in range(horizon)
    ]
    return sold_by.where(F.col("since") < start).select("product_category", F.inline(F.array(*rows)))
