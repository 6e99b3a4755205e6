"""Monthly series and what their next month will bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import PRICE, decimal_text, integer_text
from marketlens.operators.orders import line_value
from marketlens.operators.tables import materialize

YEAR = 12
# How fast the level and the seasons follow new sales.
LEVEL_SHARE, SEASON_SHARE = 0.3, 0.2


def monthly_sales(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``state``, ``group_name``, ``month`` (its first day) and ``sales``; months without any have no row.

    Lines without a value and orders without a date are left out.  Lines are summed
    per order and product group first, so few rows meet the orders."""
    groups = products.select(F.col("PRODUCTID").alias("productid"), F.col("PRODUCTGROUPNAME").alias("group_name"))
    valued = lines.select(
        "productid",
        integer_text("orderid", "long").alias("orderid"),
        integer_text("numunits").alias("numunits"),
        decimal_text("totalprice", PRICE).alias("line_totalprice"),
    ).where("orderid IS NOT NULL AND numunits IS NOT NULL AND line_totalprice IS NOT NULL")
    per_order = valued.join(groups, "productid").groupBy("orderid", "group_name").agg(F.sum(line_value()).alias("sales"))
    dated = orders.where("orderdate IS NOT NULL").select("orderid", "state", F.trunc("orderdate", "month").alias("month"))
    return per_order.join(dated, "orderid").groupBy("state", "group_name", "month").agg(F.sum("sales").cast("decimal(38,3)").alias("sales"))


def _month_number(day: Column) -> Column:
    return F.year(day) * YEAR + F.month(day)


def smoothed(sales: Column) -> Column:
    """The level and the last twelve seasons of an array of monthly values, by
    additive exponential smoothing that starts from the first year."""
    first = F.slice(sales, 1, YEAR)
    mean = F.aggregate(first, F.lit(0.0), lambda total, x: total + x) / YEAR

    def step(known: Column, x: Column) -> Column:
        old = F.get(known["season"], F.lit(0))
        level = LEVEL_SHARE * (x - old) + (1 - LEVEL_SHARE) * known["level"]
        season = SEASON_SHARE * (x - level) + (1 - SEASON_SHARE) * old
        return state(level, F.concat(F.slice(known["season"], 2, YEAR - 1), F.array(season)))

    def state(level: Column, season: Column) -> Column:
        return F.struct(level.alias("level"), season.alias("season")).cast("struct<level: double, season: array<double>>")

    later = F.slice(sales, YEAR + 1, F.greatest(F.size(sales) - YEAR, F.lit(0)))
    return F.aggregate(later, state(mean, F.transform(first, lambda x: x - mean)), step)


def forecast_next_month(sales: DataFrame, *keys: str) -> DataFrame:
    """The month after the last one, forecast for each series, beside its value a year earlier.

    ``sales`` has the columns ``keys``, ``month`` and ``sales``.  All series run over
    the same months, with 0 where they have no row; null is a key like any other.
    Under twelve months give no rows.  A series is one short array, so any number of
    them is spread over the tasks.
    """
    sales = materialize(sales)
    number = _month_number(F.col("month"))
    first, last, after = sales.agg(F.min(number), F.max(number), F.add_months(F.max("month"), 1)).first()
    if first is None or last - first + 1 < YEAR:
        first, last, sales = 0, YEAR - 1, sales.limit(0)
    by_month = F.map_from_entries(F.collect_list(F.struct(number, "sales")))
    series = sales.groupBy(*keys).agg(by_month.alias("known"))
    nothing = F.lit(0).cast("decimal(38,3)")
    whole = F.transform(F.sequence(F.lit(first), F.lit(last)), lambda m: F.coalesce(F.try_element_at("known", m), nothing))
    found = series.select(*keys, whole.alias("sales")).withColumn("model", smoothed(F.col("sales").cast("array<double>")))
    return found.select(
        *keys,
        F.lit(after).cast("date").alias("forecast_month"),
        (F.col("model.level") + F.get("model.season", F.lit(0))).alias("forecast"),
        F.get("sales", F.lit(last - first + 1 - YEAR)).alias("last_year"),
    )
