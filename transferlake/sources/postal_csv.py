"""Reading the postal-code lookup CSV, whose header names only five of its six columns.

Fields are bound by position to an explicit schema, so the short header
line is simply skipped. Quoted fields may hold commas, quotes (doubled)
and line breaks; ``multi_line`` keeps such records whole, which makes
each file one task, so large lookups should arrive as several files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake import config


def read_positional_csv(spark: SparkSession, path: str, names: list[str] | None = None,
                        multi_line: bool = True) -> DataFrame:
    """Read a headed CSV binding fields by position to ``names`` (all strings); empty fields are NULL."""
    names = names or config.POSTAL_COLUMNS
    schema = ", ".join(f"`{n}` string" for n in names)
    df = (spark.read.schema(schema)
          .option("header", True).option("enforceSchema", True)
          .option("multiLine", multi_line).option("quote", '"').option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("mode", "PERMISSIVE").option("encoding", "UTF-8")
          .csv(path))
    return df.select(*[F.when(F.col(n) != "", F.col(n)).alias(n) for n in names])


def read_code_csv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a code table CSV (code, canonical label, category) with every column as text.

    Codes stay exactly as written, so '010' and '10' remain different codes.
    ``kind`` is 'use' or 'standard' and names the columns as the delivered tables do.
    """
    prefix = "uso" if kind == "use" else "padrao"
    names = [f"{prefix}_codigo", f"{prefix}_descricao_canonical", f"{prefix}_categoria"]
    return read_positional_csv(spark, path, names, multi_line=False)
