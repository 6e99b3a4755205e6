"""Retail invoice operators: amounts, discounts, calendar features, cleansing.

Invoice files carry every value as text.  Quantities and prices are parsed
with the text-number rules into decimals and the money arithmetic stays in
decimals, so amounts round exactly (half away from zero), never through
binary floating point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import (
    LOAD_DATE_TEXT,
    as_date,
    as_timestamp,
    strict_date,
    strict_timestamp,
)
from marketlens.functions.numbers import (
    decimal_text,
    exact_decimal_text,
    integer_or_zero,
    integer_text,
    truncating_division_or_zero,
)
from marketlens.functions.text import strip_control
from marketlens.operators.tables import broadcast_if_small, materialize

# Decimal places of parsed quantities and prices, in 18 digits each, so that a product
# of two keeps all its places.  A number takes the first that holds it exactly.
INVOICE_PLACES = (8, 4)
AMOUNT = "decimal(38,2)"

# Countries of the undiscounted-lines report, as written in the files.
REPORT_COUNTRIES = ("United Kingdom", "France", "USA")


def total_amount() -> Column:
    """Quantity times unit price, rounded half away from zero to 2 places.

    Numbers of up to 10 digits before the point and 8 after it, or 14 and 4, are
    multiplied exactly; longer ones give null."""
    products = (
        exact_decimal_text("Quantity", n) * exact_decimal_text("UnitPrice", m) for n in INVOICE_PLACES for m in INVOICE_PLACES
    )
    return F.coalesce(*(F.round(product, 2).cast(AMOUNT) for product in products))


def order_id() -> Column:
    """Invoice number and client joined by a pipe; a null part is skipped."""
    return F.concat_ws("|", "InvoiceNo", "CustomerID")


def flat_discount(amount: Column) -> Column:
    """3 when the amount exceeds 15, otherwise 0 (null amounts included)."""
    return F.when(amount > 15, 3).otherwise(0)


def tiered_discount(amount: Column) -> Column:
    """0 below 15, 3 from 15 to 20 inclusive, 4 above; null for a null amount."""
    return F.when(amount < 15, 0).when(amount <= 20, 3).when(amount > 20, 4)


def select_cast_alias(invoices: DataFrame) -> DataFrame:
    """Four renamed columns; the stock code as an integer, null when not numeric."""
    return invoices.select(
        "id",
        F.col("InvoiceNo").alias("invoice_no"),
        F.col("CustomerID").alias("client_id"),
        integer_text("StockCode").alias("stock_code"),
        F.col("InvoiceNo").alias("order_ref"),
    )


def with_columns(invoices: DataFrame) -> DataFrame:
    """Rename the client column and add a constant; everything else unchanged."""
    return invoices.withColumnsRenamed({"CustomerID": "client_id"}).withColumn(
        "constant_value", F.lit(50)
    )


def invoice_amounts(invoices: DataFrame) -> DataFrame:
    """Per invoice line: order id and amount."""
    return invoices.select("id", order_id().alias("order_id"), total_amount().alias("total_amount"))


def with_flat_discount(invoices: DataFrame) -> DataFrame:
    """Per invoice line: amount and flat discount."""
    return invoices.select("id", total_amount().alias("total_amount")).withColumn(
        "discount_flat", flat_discount(F.col("total_amount"))
    )


def with_tiered_discount(invoices: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per invoice line: amount, tiered discount and net income (plus ``keep`` columns)."""
    amount = F.col("total_amount")
    return (
        invoices.select("id", *keep, total_amount().alias("total_amount"))
        .withColumn("discount", tiered_discount(amount))
        .withColumn("net_income", (amount - F.col("discount")).cast(AMOUNT))
    )


def undiscounted_lines(invoices: DataFrame, countries=REPORT_COUNTRIES) -> DataFrame:
    """Lines with no tiered discount from the given countries (exact names)."""
    return (
        with_tiered_discount(invoices, keep=("Country",))
        .where((F.col("discount") == 0) & F.col("Country").isin(list(countries)))
        .select("id", "Country", "total_amount", "discount")
    )


def date_parse(invoices: DataFrame) -> DataFrame:
    """Invoice date and time text parsed strictly; bad text gives null."""
    return invoices.select(
        "id",
        strict_date("InvoiceDate").alias("invoice_date"),
        strict_timestamp("InvoiceTimestamp").alias("invoice_ts"),
    )


def date_arithmetic(invoices: DataFrame, as_of) -> DataFrame:
    """Calendar features of the invoice date relative to ``as_of``."""
    d = F.col("invoice_date")
    return invoices.select("id", strict_date("InvoiceDate").alias("invoice_date")).select(
        "id",
        "invoice_date",
        F.add_months(d, 2).alias("plus_2_months"),
        F.date_add(d, 30).alias("plus_30_days"),
        F.date_sub(d, 25).alias("minus_25_days"),
        F.datediff(as_date(as_of), d).alias("age_days"),
        F.quarter(d).alias("quarter"),
    )


def date_epoch_format(invoices: DataFrame) -> DataFrame:
    """Epoch seconds of the date's UTC midnight and two text forms."""
    d = F.col("invoice_date")
    return invoices.select("id", strict_date("InvoiceDate").alias("invoice_date")).select(
        "id",
        "invoice_date",
        (F.unix_date(d).cast("long") * 86400).alias("epoch_seconds"),
        F.date_format(d, "dd-MM-yyyy").alias("date_dmy"),
        F.date_format(d, "yyyy-MM-dd").alias("date_ymd"),
    )


def load_stamps(invoices: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Load time and formatted load date (the day's midnight, 12-hour clock)."""
    at = as_timestamp(as_of)
    return invoices.select(
        "id",
        at.alias("load_time"),
        F.date_format(F.date_trunc("day", at), LOAD_DATE_TEXT).alias("load_date"),
    )


def clean_columns(invoices: DataFrame) -> DataFrame:
    """Trimmed description length, strict integer parses defaulting to 0, and
    their truncating quotient defaulting to 0."""
    q = integer_or_zero("Quantity")
    p = integer_or_zero("UnitPrice")
    return invoices.select(
        "id",
        F.length(strip_control("Description")).alias("description_length"),
        q.alias("quantity_int"),
        p.alias("price_int"),
    ).withColumn(
        "quantity_per_price", truncating_division_or_zero("quantity_int", "price_int")
    )


def enrich_invoices(invoices: DataFrame) -> DataFrame:
    """The daily retail report: order id, amount, tiered discount, net income,
    invoice date and its quarter."""
    amount = F.col("total_amount")
    return (
        invoices.select(
            F.col("id").cast("long").alias("id"),
            "InvoiceNo",
            "CustomerID",
            order_id().alias("order_id"),
            total_amount().alias("total_amount"),
            strict_date("InvoiceDate").alias("invoice_date"),
        )
        .withColumn("discount", tiered_discount(amount))
        .withColumn("net_income", (amount - F.col("discount")).cast(AMOUNT))
        .withColumn("quarter", F.quarter("invoice_date"))
        .select(
            "id",
            "InvoiceNo",
            "CustomerID",
            "order_id",
            "total_amount",
            "discount",
            "net_income",
            "invoice_date",
            "quarter",
        )
    )


def doubled_median(counted: DataFrame, key: str, value: str) -> DataFrame:
    """``key`` and ``middle``, the sum of the middle two values of each key, an odd one's twice.

    ``counted`` has every value once with its number ``n``, so a key with very many
    rows takes no more room than its different values."""
    upto = F.sum("n").over(Window.partitionBy(key).orderBy(value))
    total = F.sum("n").over(Window.partitionBy(key))
    ranked = counted.select(key, value, (2 * upto).alias("upto"), total.alias("total"))
    lower, upper = (F.min(F.when(reached, F.col(value))) for reached in (F.col("upto") >= F.col("total"), F.col("upto") > F.col("total")))
    return ranked.groupBy(key).agg((lower + upper).alias("middle"))


def price_outliers(invoices: DataFrame, times: int = 10) -> DataFrame:
    """Invoice lines whose price is more than ``times`` the usual spread away from the usual price of their item.

    Usual are medians, of an item's prices and of their distances to its usual
    price, compared exactly.  Rows with one id count once; those without item or
    readable price are left out.  Only different prices are ranked, and few of them
    are outliers, so the lines are not shuffled by item.
    """
    lines = invoices.dropDuplicates(["id"]).select("id", "StockCode", decimal_text("UnitPrice", "decimal(28,10)").alias("price"))
    lines = lines.where("StockCode IS NOT NULL AND price IS NOT NULL")
    counted = materialize(lines.groupBy("StockCode", "price").agg(F.count(F.lit(1)).alias("n")))
    usual = doubled_median(counted, "StockCode", "price").withColumnRenamed("middle", "usual")
    # Twice the distance, as the median is known twice.
    apart = counted.join(usual, "StockCode").withColumn("apart", F.abs(2 * F.col("price") - F.col("usual")))
    distances = apart.groupBy("StockCode", "apart").agg(F.sum("n").alias("n"))
    spread = doubled_median(distances, "StockCode", "apart").withColumnRenamed("middle", "spread")
    far = apart.join(spread, "StockCode").where(2 * F.col("apart") > times * F.col("spread"))
    found = broadcast_if_small(far.select("StockCode", "price", "usual", "spread"))
    return lines.join(found, ["StockCode", "price"]).select(
        "id",
        "StockCode",
        F.col("price").cast("double").alias("price"),
        (F.col("usual") / 2).cast("double").alias("usual_price"),
        (F.col("spread") / 4).cast("double").alias("spread"),
    )
