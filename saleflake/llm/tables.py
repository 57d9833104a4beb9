"""Intermediate tables that later steps read again after an executor is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame

from saleflake.session import new_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once as Parquet under the shared checkpoint folder and read it back."""
    path = new_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
