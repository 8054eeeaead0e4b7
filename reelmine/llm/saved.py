"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmine.session import new_run_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read back: computed once, and not lost with an executor."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
