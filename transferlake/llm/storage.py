"""Intermediate tables in the shared folder that Spark's checkpoints use."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from transferlake.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below spark.checkpoint.dir and read it back.

    Later jobs then start from the files, also after executors are lost, and
    Spark knows the table's true size when it picks a join.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
