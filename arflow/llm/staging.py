"""Intermediate tables of the operators, written once to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from arflow.sources.tables import fresh_path


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new path of the shared work folder and read it back.

    What it took to compute is then done once, whatever reads it later and
    whichever executors are lost.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as it takes to be no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
