"""Declared schemas of the file inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# Orders as delivered in tab files with a header; bound by position.
ORDERS = T.StructType(
    [
        T.StructField("orderid", T.LongType()),
        T.StructField("customerid", T.LongType()),
        T.StructField("campaignid", T.IntegerType()),
        T.StructField("orderdate", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("paymenttype", T.StringType()),
        T.StructField("totalprice", T.DoubleType()),
        T.StructField("numorderlines", T.IntegerType()),
        T.StructField("numunit", T.IntegerType()),
    ]
)

# The national address registry extract, all text.
ADDRESSES = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "id_bano",
            "numero_voie",
            "nom_voie",
            "code_postal",
            "nom_commune",
            "code_source_bano",
            "latitude",
            "longitude",
        )
    ]
)

# Spooled invoice files: a numeric row id, then the invoice columns as text.
INVOICE_SPOOL = T.StructType(
    [T.StructField("id", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "source_file",
            "InvoiceNo",
            "StockCode",
            "Description",
            "Quantity",
            "InvoiceDate",
            "UnitPrice",
            "CustomerID",
            "Country",
            "InvoiceTimestamp",
        )
    ]
)

# The envelope of a message read from a topic.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
