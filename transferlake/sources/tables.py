"""Readers for the delivered tables: sheet rows, sheet headers, postal lookup, code tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from transferlake.session import apply_settings

TABLE_NAMES = ["transfer_rows", "sheet_headers", "postal_codes", "use_codes", "standard_codes"]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one delivered Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt over all cores where their files give fewer tasks than that; larger tables stay as they are.

    Typing a row costs far more than moving it, and a file of one row group is a single task.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores, *keys) if rows.rdd.getNumPartitions() < cores else rows


@dataclass
class Inputs:
    """The five delivered tables of one load."""

    transfer_rows: DataFrame
    sheet_headers: DataFrame
    postal_codes: DataFrame
    use_codes: DataFrame
    standard_codes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Inputs":
        """Read the five tables; the session gets the SQL settings the jobs rely on (UTC, ANSI, text partitions)."""
        apply_settings(spark)
        rows, *others = (read_table(spark, tables_dir, n) for n in TABLE_NAMES)
        return cls(dealt_out(rows, "sheet_name", "row_num"), *others)

    def rows(self, name: str) -> int:
        """Row count of one delivered table (from file metadata), remembered per instance."""
        cache = self.__dict__.setdefault("_rows", {})
        if name not in cache:
            cache[name] = getattr(self, name).count()
        return cache[name]
