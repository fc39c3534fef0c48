"""Intermediate tables of long jobs, kept on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chatlake.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table into a new folder under the checkpoint folder and read it back.

    Later steps start from the written files, so they neither repeat earlier
    work nor depend on the executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
