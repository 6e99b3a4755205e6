"""Zip-code record messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.posts import ZIPCODE_SCHEMA, parse_json


def parse_zipcodes(messages: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Message values (cast to text) parsed to Zipcode, ZipCodeType, City, State."""
    return messages.select(
        *keep, parse_json(F.col("value").cast("string"), ZIPCODE_SCHEMA).alias("z")
    ).select(*keep, "z.*")


def share_globally(df: DataFrame, view: str) -> str:
    """Register rows as a global view; returns its qualified name."""
    df.createOrReplaceGlobalTempView(view)
    db = df.sparkSession.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return f"{db}.{view}"


def rows_per_state(spark: SparkSession, qualified_view: str) -> DataFrame:
    """Rows per State of a shared view, queried from another session."""
    other = spark.newSession()
    return other.sql(f"SELECT State, count(*) AS n FROM {qualified_view} GROUP BY State")
