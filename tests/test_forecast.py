"""Demand forecasts: against smoothing month by month, and on months they have not seen."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from souk.operators import forecast as D
from souk.plans import forecast as jobs
from souk.sources.tables import load_tables
from tests.oracle import table_frame

JANUARY = 2024 * 12


def made_up(spark, listed, units):
    products = table_frame(spark, "products", [
        dict(product_id=p, stock_qty=s, created_at=dt.datetime(2024, m, 5, tzinfo=dt.timezone.utc)) for p, m, s in listed])
    monthly = spark.createDataFrame([(p, JANUARY + m - 1, u) for p, m, u in units], "product_id bigint, month int, units bigint")
    return products, monthly


def walked(history, a):
    """The weighted mean of the months so far, one month at a time."""
    total = weight = 0.0
    for units in history:
        total, weight = total * (1 - a) + units, weight * (1 - a) + 1
    return total / weight if weight else None


def test_forecasts_equal_smoothing_month_by_month(spark):
    sales = {1: [4, 0, 0, 7, 1, 9, 2, 0, 3], 2: [0, 0, 5, 5, 5, 5, 5, 5, 5], 3: [0] * 9}
    products, monthly = made_up(spark, [(1, 1, 3), (2, 3, 0), (3, 10, None)],
                                [(p, m + 1, u) for p, row in sales.items() for m, u in enumerate(row) if u])
    starts = {1: 0, 2: 2}
    for r in D.forecasts(products, monthly, JANUARY + 9).collect():
        for t in range(D.TRIALS + 1):
            for i, a in enumerate(D.SMOOTHINGS):
                want = walked(sales[r.product_id][starts[r.product_id]:9 - t], a) if r.product_id in starts else None
                assert r[f"f_{t}_{i}"] == (None if want is None else pytest.approx(want)), (r.product_id, t, a)


def test_reorders_cover_what_stock_lacks(spark):
    products, monthly = made_up(spark, [(1, 1, 3), (2, 1, 50), (3, 1, None), (4, 1, -2)],
                                [(p, m, 10) for p in (1, 2, 3) for m in range(1, 10)])
    found = D.forecasts(products, monthly, JANUARY + 9)
    rows = {r.product_id: tuple(r)[1:] for r in D.forecast_demand(found, D.best_smoothing(found)).collect()}
    assert rows == {1: (10.0, 0.0, 7), 2: (10.0, 0.0, 0), 3: (10.0, 0.0, 10), 4: (0.0, 0.0, 2)}


def test_the_last_month_is_forecast_better_than_by_the_month_before(spark, data_root):
    root = f"{data_root}/sf0.1"
    t = load_tables(spark, root)
    monthly = D.monthly_units(t["order_headers"], t["order_items"])
    months = {m: monthly.filter(F.col("month") == 2024 * 12 + m - 1).drop("month").withColumnRenamed("units", f"m{m}") for m in (11, 12)}
    rows = jobs.forecast_demand(spark, root, "2024-12")
    both = rows.join(months[11], "product_id", "left").join(months[12], "product_id", "left").fillna(0, ["m11", "m12"])
    forecast, naive, none = both.agg(*[F.sum(F.pow(F.expr(e) - F.col("m12"), 2)) for e in ("expected_units", "m11", "0")]).first()
    assert rows.count() == t["products"].count()
    assert forecast < 0.8 * naive and forecast < none, (forecast, naive, none)


def test_no_orders(spark):
    products, monthly = made_up(spark, [(1, 1, 3)], [])
    found = D.forecasts(products, monthly, JANUARY + 9)
    assert [tuple(r) for r in D.forecast_demand(found, D.best_smoothing(found)).collect()] == [(1, 0.0, 0.0, 0)]
