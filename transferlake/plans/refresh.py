"""The full refresh: load, check, build and publish every layer in one Spark application.

Order: raw table, postal lookup and code tables are written; the
privacy guard and raw checks run on the written raw table; if any fails
the run stops before Silver. Otherwise Silver and the three Gold tables
are built from the written tables (so each layer's lineage starts at
files), the model checks run, and the gate decides: a failing gate
raises and leaves the run unpublished, anything else commits it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.operators import conform, gold, load, profile, quality
from transferlake.plans.layers import DEFAULT_CHECK_TIME, DEFAULT_RUN_TIME, Layers
from transferlake.session import apply_settings, checkpoint_root
from transferlake.sources.tables import Inputs
from transferlake.sources.warehouse import Warehouse, new_run_id
from transferlake.sources.workbook import data_rows, header_cells, read_workbooks

GATE_SCHEMA = "status string, checks bigint, warnings bigint, failures bigint"

log = logging.getLogger(__name__)


def warehouse_for(spark: SparkSession, root: str | None = None) -> Warehouse:
    """The warehouse at ``root``, or under the session's shared checkpoint folder."""
    return Warehouse(spark, root or f"{checkpoint_root(spark)}/warehouse")


def _gate(results: list[DataFrame]) -> dict:
    return quality.quality_gate(quality.union_all(results)).first().asDict()


def warn_missing_headers(sheet_headers: DataFrame) -> list:
    """Log a warning for every delivered month sheet lacking expected headers; returns those rows.

    The header table is small (one row per header cell), so its drift rows
    are collected for the log.
    """
    drift = profile.sheet_schema_drift(sheet_headers).where(F.size("missing_headers") > 0).collect()
    for row in drift:
        log.warning("sheet %s in %s lacks headers %s; those fields load as NULL",
                    row.sheet_name, row.drop_file, ", ".join(row.missing_headers))
    return drift


def _write_silver(warehouse: Warehouse, run_id: str, silver: DataFrame) -> DataFrame:
    """Write Silver ordered by transaction month, so that reads of a few months skip most of each file.

    Late rows reach back decades: with a folder per month, every task would write hundreds of tiny files.
    """
    return warehouse.write(run_id, "silver", silver.sortWithinPartitions("month_year"))


def refresh(spark: SparkSession, inputs: Inputs, warehouse: Warehouse, run_time: str = DEFAULT_RUN_TIME,
            now: str = DEFAULT_CHECK_TIME, name_mode: str = "partial") -> dict:
    """Run the whole refresh and return the gate verdict; raise QualityGateFailed on 'fail'."""
    apply_settings(spark)
    lay = Layers(inputs, run_time=run_time, name_mode=name_mode)
    run_id = new_run_id(run_time)
    if load.latest_deliveries(inputs.sheet_headers).isEmpty():
        raise ValueError("no month sheet was delivered")
    warn_missing_headers(inputs.sheet_headers)
    raw = warehouse.write(run_id, "raw", lay.raw, ["source_sheet"])
    postal = warehouse.write(run_id, "postal_lookup", lay.postal_lookup)
    report = conform.postal_load_report(postal).first()
    log.info("postal lookup loaded: %s rows, %s distinct codes", report.rows_loaded, report.distinct_codes)
    codes = warehouse.write(run_id, "code_tables", lay.code_tables)

    results = [quality.privacy_results(quality.privacy_guard(raw)), quality.check_raw_transfers(raw, now)]
    verdict = _gate(results)
    if verdict["failures"] > 0:
        warehouse.write(run_id, "check_results", quality.union_all(results))
        raise quality.QualityGateFailed(verdict)

    use = codes.where(F.col("seed") == "use").select("code", "label", "category")
    std = codes.where(F.col("seed") == "standard").select("code", "label", "category")
    names = conform.postal_name_lookup(postal)
    silver = _write_silver(warehouse, run_id, conform.build_silver(raw, names, use, std, run_time, name_mode))
    monthly = warehouse.write(run_id, "gold_monthly", gold.build_monthly_summary(silver, run_time))
    ranking = warehouse.write(run_id, "gold_ranking", gold.build_neighborhood_ranking(silver, run_time))
    unit_price = warehouse.write(run_id, "gold_unit_price", gold.build_unit_price_summary(silver, run_time))
    warehouse.write(run_id, "gold_property_types", gold.build_property_type_summary(silver))

    results += [quality.check_silver_transactions(silver, use, std),
                quality.check_gold_tables(monthly, ranking, unit_price),
                quality.check_code_tables(use, std)]
    checks = warehouse.write(run_id, "check_results", quality.union_all(results))
    verdict = quality.quality_gate(checks).first().asDict()
    if verdict["status"] == "fail":
        raise quality.QualityGateFailed(verdict)
    warehouse.commit(run_id, run_time, ["raw", "postal_lookup", "code_tables", "silver", "gold_monthly",
                                        "gold_ranking", "gold_unit_price", "gold_property_types", "check_results"], verdict["status"])
    return verdict


def load_workbooks(spark: SparkSession, path: str, lookups: Inputs, warehouse: Warehouse, run_time: str = DEFAULT_RUN_TIME,
                   name_mode: str = "partial") -> DataFrame:
    """Load the XLSX workbooks at ``path`` through to Silver, and return it as written.

    ``path`` is anything that Spark can list files of. Only the postal and code
    tables of ``lookups`` are used. The workbooks are parsed once; their rows, the
    raw table and Silver are written to one run of ``warehouse``, which is committed.
    """
    apply_settings(spark)
    run_id = new_run_id(run_time)
    cells = warehouse.write(run_id, "workbook_rows", read_workbooks(spark, path))
    headers, rows = header_cells(cells), data_rows(cells)
    if load.latest_deliveries(headers).isEmpty():
        raise ValueError(f"no month sheet in the workbooks at {path}")
    warn_missing_headers(headers)
    raw = warehouse.write(run_id, "raw", load.load_transfer_sheets(rows, headers, run_time, skip_blank=False), ["source_sheet"])
    names = conform.postal_name_lookup(conform.load_postal_lookup(lookups.postal_codes))
    silver = conform.build_silver(raw, names, conform.code_table(lookups.use_codes, "use"),
                                  conform.code_table(lookups.standard_codes, "standard"), run_time, name_mode)
    silver = _write_silver(warehouse, run_id, silver)
    warehouse.commit(run_id, run_time, ["raw", "silver"], "pass")
    return silver


def refresh_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh everything from the delivered tables and return the gate verdict as one row.

    A failing gate stops the refresh (nothing is published); the verdict
    is still returned so the caller sees why.
    """
    try:
        verdict = refresh(spark, Inputs.read(spark, tables_dir), warehouse_for(spark))
    except quality.QualityGateFailed as failed:
        verdict = failed.args[0]
    return spark.createDataFrame([verdict], GATE_SCHEMA)
