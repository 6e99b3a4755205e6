"""Intermediate tables of the training-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlens.session import fresh_path


def saved(df: DataFrame) -> DataFrame:
    """The table, written once to the shared folder and read back.

    Later uses don't compute it again, every use sees the same rows, and a lost
    executor costs no more than reading its files anew.
    """
    path = fresh_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
