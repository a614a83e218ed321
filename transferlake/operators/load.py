"""Loading sheet drops into the raw transaction table.

A drop is every file published at one ``dropped_at``. Drops apply in
time order and each delivered month sheet replaces all earlier rows of
that sheet name, so the raw table holds, per sheet name, exactly the
rows of the latest drop that lists the sheet. That rule is expressed as
a semi-join against the winning (sheet, drop) pairs instead of a loop
over drops, so the load is one narrow scan plus a tiny aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlake import config
from transferlake.functions.text import strip_cell
from transferlake.session import run_timestamp

RAW_COLUMNS = config.KEPT_FIELDS + ["source_sheet", "ingested_at"]


def is_loadable_sheet(name: F.Column) -> F.Column:
    """True for month-sheet names: three capital letters, a hyphen, four digits."""
    return F.coalesce(name.rlike(config.LOADABLE_SHEET_PATTERN), F.lit(False))


def deliveries(sheet_headers: DataFrame, transfer_rows: DataFrame | None = None) -> DataFrame:
    """Distinct (sheet_name, dropped_at) deliveries of loadable sheets.

    A drop delivers a sheet when it lists it among its headers (even
    with no data rows) or carries rows of it.
    """
    listed = sheet_headers.select("sheet_name", "dropped_at")
    if transfer_rows is not None:
        listed = listed.unionByName(transfer_rows.select("sheet_name", "dropped_at"))
    return listed.where(is_loadable_sheet(F.col("sheet_name"))).distinct()


def latest_deliveries(sheet_headers: DataFrame, transfer_rows: DataFrame | None = None) -> DataFrame:
    """Per loadable sheet name, the ``dropped_at`` of the latest drop delivering it."""
    return (deliveries(sheet_headers, transfer_rows)
            .groupBy("sheet_name").agg(F.max("dropped_at").alias("dropped_at")))


def is_blank_row(cols: list[str] | None = None) -> F.Column:
    """True when every cell of the row is NULL (before cleaning)."""
    cols = cols or config.ALL_CELL_FIELDS
    return reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])


def clean_cells(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Strip edge white space from each cell and turn empty text into NULL."""
    cols = cols or config.KEPT_FIELDS
    typed = df.withColumns({c: F.col(c).cast("string") for c in cols if dict(df.dtypes).get(c) != "string"})
    return typed.withColumns({c: strip_cell(c) for c in cols})


def conform_rows(rows: DataFrame, run_time, skip_blank: bool = True) -> DataFrame:
    """Raw-table shape of sheet rows: blank rows skipped, kept cells cleaned,
    restricted cells dropped, lineage columns added.

    ``skip_blank=False`` leaves the all-NULL test to the caller; it is for
    consumers that drop such rows anyway (typing needs an amount), so the
    scan can prune the columns they do not read.
    """
    present = [c for c in config.ALL_CELL_FIELDS if c in rows.columns]
    if skip_blank:
        rows = rows.where(~is_blank_row(present))
    kept = rows
    for c in config.KEPT_FIELDS:
        if c not in kept.columns:
            kept = kept.withColumn(c, F.lit(None).cast("string"))
    cleaned = clean_cells(kept)
    return cleaned.select(
        *config.KEPT_FIELDS,
        F.col("sheet_name").alias("source_sheet"),
        run_timestamp(run_time).alias("ingested_at"),
    )


def load_transfer_sheets(transfer_rows: DataFrame, sheet_headers: DataFrame, run_time,
                         skip_blank: bool = True) -> DataFrame:
    """The raw transaction table after applying every drop in time order.

    Only month-named sheets load; each sheet name keeps the rows of the
    latest drop delivering it (files of one drop add together; an
    emptied sheet keeps nothing); all-NULL rows are skipped; kept cells
    are cleaned; the two restricted registry columns never appear.
    """
    winners = latest_deliveries(sheet_headers)
    current = (transfer_rows.where(is_loadable_sheet(F.col("sheet_name")))
               .join(winners, ["sheet_name", "dropped_at"], "left_semi"))
    return conform_rows(current, run_time, skip_blank)


def load_every_delivery(transfer_rows: DataFrame, sheet_headers: DataFrame, skip_blank: bool = True) -> DataFrame:
    """The rows of every delivery, also of replaced ones, with the drop's time as ``ingested_at``."""
    listed = transfer_rows.join(deliveries(sheet_headers), ["sheet_name", "dropped_at"], "left_semi")
    return conform_rows(listed, F.col("dropped_at"), skip_blank)


def delivery_periods(sheet_headers: DataFrame) -> DataFrame:
    """(source_sheet, ingested_at, replaced_at): from when to when each delivery's rows stood in the raw table."""
    by_sheet = Window.partitionBy("sheet_name").orderBy("dropped_at")
    return deliveries(sheet_headers).select(
        F.col("sheet_name").alias("source_sheet"), F.col("dropped_at").alias("ingested_at"),
        F.lead("dropped_at").over(by_sheet).alias("replaced_at"))


def load_audit(transfer_rows: DataFrame, sheet_headers: DataFrame) -> DataFrame:
    """Rows deleted and inserted per (drop, sheet) when drops apply one after another.

    A drop replaces each loadable sheet it delivers, so the rows it
    deletes are those of the sheet's previous delivery and the rows it
    inserts are its own non-blank rows. The table size after a drop is a
    running sum of (inserted - deleted) over drops in time order. All of
    this runs on the small (sheet, drop) count table, never on the rows.
    """
    delivered = deliveries(sheet_headers)
    counts = (transfer_rows.where(is_loadable_sheet(F.col("sheet_name")) & ~is_blank_row())
              .groupBy("sheet_name", "dropped_at").agg(F.count("*").alias("_rows")))
    per_delivery = delivered.join(counts, ["sheet_name", "dropped_at"], "left").withColumn(
        "rows_inserted", F.coalesce(F.col("_rows"), F.lit(0).cast("long")))
    by_sheet = Window.partitionBy("sheet_name").orderBy("dropped_at")
    changes = per_delivery.withColumn(
        "rows_deleted", F.coalesce(F.lag("rows_inserted").over(by_sheet), F.lit(0).cast("long")))
    per_drop = changes.groupBy("dropped_at").agg(F.sum(F.col("rows_inserted") - F.col("rows_deleted")).alias("_delta"))
    totals = per_drop.select(
        "dropped_at",
        F.sum("_delta").over(Window.orderBy("dropped_at").rowsBetween(Window.unboundedPreceding, 0))
        .cast("long").alias("table_rows"))
    return changes.join(totals, "dropped_at").select(
        "dropped_at", F.col("sheet_name").alias("source_sheet"), "rows_deleted", "rows_inserted", "table_rows")


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append sheets whose column sets differ; a column a sheet lacks is NULL there, repeats are kept."""
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
