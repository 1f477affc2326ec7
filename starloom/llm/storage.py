"""Intermediate tables of corpus jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starloom.session import checkpoint_root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written below ``spark.checkpoint.dir``; survives lost executors."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
