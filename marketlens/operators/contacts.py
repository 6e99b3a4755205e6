"""Contact data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import is_valid_phone

# SQL body of the phone check: strip characters 0-32 at both ends, then
# require 0 and nine ASCII digits.  A SQL function is inlined by the analyzer,
# so it runs as native code like the DataFrame form.
VALID_PHONE_FUNCTION = r"""
CREATE OR REPLACE TEMPORARY FUNCTION valid_phone(phone STRING)
RETURNS BOOLEAN
RETURN coalesce(
  regexp_replace(phone, '^[\\x00-\\x20]+|[\\x00-\\x20]+\\z', '') RLIKE '^0[0-9]{9}\\z',
  false)
"""


def phone_validation(contacts: DataFrame, column: str = "phone_number") -> DataFrame:
    """Each contact flagged with whether its number is a valid national number."""
    return contacts.select("contact_id", column, is_valid_phone(column).alias("is_valid"))


def register_valid_phone(spark: SparkSession) -> None:
    """Make ``valid_phone(text)`` callable from SQL in this session."""
    spark.sql(VALID_PHONE_FUNCTION)


def phone_check_sql(spark: SparkSession, contacts: DataFrame, view: str = "contact_phones") -> DataFrame:
    """The phone check run as SQL over the contacts registered as ``view``."""
    register_valid_phone(spark)
    contacts.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT contact_id, phone_number, valid_phone(phone_number) AS is_valid FROM {view}"
    )
