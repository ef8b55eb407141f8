"""Next month's demand per product, and what to reorder for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import forecast as D
from ..sources.sinks import write_and_read
from ..sources.tables import load_tables
from .inventory import job_folder


def forecast_demand(spark: SparkSession, root: str, month: str | None = None) -> DataFrame:
    """Forecast ``month`` (``yyyy-MM``), by default the one after the latest order, from all months before it."""
    t = load_tables(spark, root)
    if month is None:
        latest = t["order_headers"].agg(F.max(D.month_number("placed_at"))).first()[0]
        number = (latest or 0) + 1
    else:
        year, of_year = map(int, month.split("-"))
        number = year * 12 + of_year - 1
    label = f"{number // 12:04d}-{number % 12 + 1:02d}"
    out = job_folder(spark, "forecast_demand", root, ("products", "order_items", "order_headers"))
    monthly = D.monthly_units(t["order_headers"], t["order_items"])
    found = write_and_read(D.forecasts(t["products"], monthly, number), f"{out}/month={label}")
    return D.forecast_demand(found, D.best_smoothing(found)).withColumn("month", F.lit(label))
