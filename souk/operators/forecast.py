"""Forecasting demand by exponential smoothing, with the smoothing chosen on past months.

A smoothed forecast is a weighted mean of all earlier months, in which each
month weighs ``1 - a`` times as much as the one after it.  Written out as a sum
it needs no walk through the months: one grouped sum over a product's monthly
units gives its forecasts for several months and several values of ``a`` at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import in_domain
from ..functions.times import utc_date
from ..sources.schemas import RESTOCK_STATES
from .reports import distinct_lines, distinct_orders

SMOOTHINGS = (0.02, 0.05, 0.1, 0.2, 0.35, 0.6, 1.0)
# So many past months are forecast from those before them, to choose the smoothing and to learn the usual error.
TRIALS = 6
# Stock held against forecasts that are too low, in usual errors: enough for about 95% of months.
SAFETY = 2.06


def month_number(ts) -> Column:
    """Months since year 0 of the instant in UTC."""
    return F.year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1


def monthly_units(order_headers: DataFrame, order_items: DataFrame) -> DataFrame:
    """Units per product and month of placement; cancelled, returned and undated orders are no demand."""
    placed = distinct_orders(order_headers).filter(
        F.col("placed_at").isNotNull() & ~F.coalesce(in_domain("order_status", RESTOCK_STATES), F.lit(False))
    ).select("order_id", month_number("placed_at").alias("month"))
    return distinct_lines(order_items).join(placed, "order_id").groupBy("product_id", "month").agg(
        F.sum("quantity").cast("bigint").alias("units"))


def forecasts(products: DataFrame, monthly: DataFrame, month: int) -> DataFrame:
    """Per product: ``f_<trial>_<smoothing>`` for ``month`` (trial 0) and the months before it, and ``u_<trial>``, the units sold.

    A product's history starts when it was listed or first sold. Months without
    sales count as zero; a forecast without any history is NULL.
    """
    sums = []
    for trial in range(TRIALS + 1):
        age = month - trial - 1 - F.col("month")
        sums.append(F.sum(F.when(age == -1, F.col("units"))).alias(f"u_{trial}"))
        sums += [F.sum(F.when(age >= 0, F.col("units") * F.pow(F.lit(1 - a), age))).alias(f"s_{trial}_{i}")
                 for i, a in enumerate(SMOOTHINGS)]
    sold = monthly.groupBy("product_id").agg(F.min("month").alias("_first"), *sums)
    known = products.select("product_id", "stock_qty", month_number("created_at").alias("_listed")).join(sold, "product_id", "left")
    columns = []
    for trial in range(TRIALS + 1):
        months = month - trial - F.least("_listed", "_first")
        columns.append(F.coalesce(f"u_{trial}", F.lit(0)).alias(f"u_{trial}"))
        for i, a in enumerate(SMOOTHINGS):
            weights = (1 - F.pow(F.lit(1 - a), months)) / a
            columns.append(F.when(months > 0, F.coalesce(f"s_{trial}_{i}", F.lit(0)) / weights).alias(f"f_{trial}_{i}"))
    return known.select("product_id", "stock_qty", *columns)


def best_smoothing(found: DataFrame) -> int:
    """The position in ``SMOOTHINGS`` whose forecasts of past months were closest, by squared error over all products."""
    errors = found.agg(*[
        F.sum(sum((F.coalesce(F.pow(F.col(f"f_{t}_{i}") - F.col(f"u_{t}"), 2), F.lit(0.0)) for t in range(1, TRIALS + 1)), F.lit(0.0)))
        for i in range(len(SMOOTHINGS))]).first()
    return min(range(len(SMOOTHINGS)), key=lambda i: errors[i] or 0.0)


def forecast_demand(found: DataFrame, smoothing: int) -> DataFrame:
    """Per product: units expected, the usual error of past forecasts, and how many to reorder.

    Reordered is what stock lacks to cover the expected units and ``SAFETY``
    usual errors. Unknown stock counts as none. Products without history expect 0.
    """
    missed = F.array_compact(F.array(*[F.abs(F.col(f"f_{t}_{smoothing}") - F.col(f"u_{t}")) for t in range(1, TRIALS + 1)]))
    usual = F.when(F.size(missed) > 0, F.aggregate(missed, F.lit(0.0), lambda a, b: a + b) / F.size(missed)).otherwise(0.0)
    expected = F.coalesce(f"f_0_{smoothing}", F.lit(0.0))
    needed = F.ceil(F.col("expected_units") + SAFETY * F.col("usual_error")) - F.coalesce("stock_qty", F.lit(0))
    return found.select("product_id", "stock_qty", expected.alias("expected_units"), usual.alias("usual_error")).select(
        "product_id", F.round("expected_units", 3).alias("expected_units"), F.round("usual_error", 3).alias("usual_error"),
        F.greatest(needed, F.lit(0)).cast("bigint").alias("reorder_qty"))
