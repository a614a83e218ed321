"""Data-quality checks as DataFrames of (table_name, check_name, observed, status).

Row-level checks of one table are computed in a single aggregation
(one pass, partial aggregation before the exchange); uniqueness and
membership checks add one grouped or anti-joined pass each. Results are
turned into rows with ``inline`` on the one-row aggregate, so nothing is
collected until the gate asks for its verdict.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transferlake import config
from transferlake.session import run_timestamp

RESULT_COLUMNS = ["table_name", "check_name", "observed", "status"]


@dataclass(frozen=True)
class Check:
    """One named check: an aggregate giving ``observed`` (None if it takes a pass of its own) and a rule for its status.

    rule is 'fail' or 'warn' (status when observed is above ``limit``),
    'floor' (fail unless observed is above ``limit``) or 'freshness'
    (warn above ``limit``, fail above ``fail_limit`` or when NULL).
    """

    name: str
    observed: Column | None = None
    rule: str = "fail"
    limit: float = 0
    fail_limit: float | None = None


def _status(o: Column, c: Check) -> Column:
    if c.rule == "fail":
        return F.when(o > c.limit, "fail").otherwise("pass")
    if c.rule == "warn":
        return F.when(o > c.limit, "warn").otherwise("pass")
    if c.rule == "floor":
        return F.when(o.isNull() | (o <= c.limit), "fail").otherwise("pass")
    if c.rule == "freshness":
        return F.when(o.isNull() | (o > c.fail_limit), "fail").when(o > c.limit, "warn").otherwise("pass")
    raise ValueError(c.rule)


def run_checks(df: DataFrame, table_name: str, checks: list[Check]) -> DataFrame:
    """Evaluate all aggregate checks of one table in one pass."""
    one = df.agg(*[c.observed.cast("double").alias(f"_c{i}") for i, c in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(c.name).alias("check_name"),
                              F.col(f"_c{i}").alias("observed"), _status(F.col(f"_c{i}"), c).alias("status"))
                     for i, c in enumerate(checks)])
    return one.select(F.inline(rows))


def single_check(observed: DataFrame, table_name: str, check: Check) -> DataFrame:
    """A check whose observed value is the only column of a one-row frame."""
    o = F.col(observed.columns[0]).cast("double")
    return observed.select(F.lit(table_name).alias("table_name"), F.lit(check.name).alias("check_name"),
                           o.alias("observed"), _status(o, check).alias("status"))


def count_nulls(col: str) -> Column:
    return F.count_if(F.col(col).isNull())


def count_violations(predicate: Column) -> Column:
    """Rows where the predicate is false; NULL passes."""
    return F.count_if(~F.coalesce(predicate, F.lit(True)))


def repeated_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Number of distinct non-NULL value tuples occurring more than once."""
    present = df.select(*cols).dropna(subset=cols)
    return present.groupBy(*cols).count().where(F.col("count") > 1).agg(F.count("*").alias("repeated"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


RAW_KEY = ["sql_cadastro", "data_transacao", "valor_transacao", "source_sheet"]
REPEATED_RAW_KEY = Check("bronze_composite_key_unique", rule="warn")
REPEATED_SILVER_ID = Check("unique_transaction_id", rule="warn")


def load_age_check(now) -> Check:
    """Days since the latest load."""
    age_days = ((F.unix_micros(run_timestamp(now)) - F.unix_micros(F.max("ingested_at"))) / F.lit(86_400_000_000.0))
    return Check("monthly_load_freshness", age_days, "freshness", config.FRESHNESS_WARN_DAYS, config.FRESHNESS_FAIL_DAYS)


def raw_count_checks() -> list[Check]:
    """The raw checks that count rows."""
    required = ["sql_cadastro", "natureza_transacao", "valor_transacao", "data_transacao", "source_sheet", "ingested_at"]
    return [Check("non_empty_table", F.count("*"), "floor", 0),
            Check("min_rows_per_sheet", F.count("source_sheet"), "floor", config.MIN_RAW_ROWS),
            *[Check(f"not_null_{c}", count_nulls(c)) for c in required],
            Check("not_null_bairro", count_nulls("bairro"), "warn")]


def check_raw_transfers(raw: DataFrame, now) -> DataFrame:
    """Raw-table checks: freshness, row counts, required fields, repeated composite keys."""
    return run_checks(raw, "raw", [load_age_check(now), *raw_count_checks()]).unionByName(
        single_check(repeated_values(raw, RAW_KEY), "raw", REPEATED_RAW_KEY))


def unknown_codes(silver: DataFrame, code_col: str, codes: DataFrame) -> DataFrame:
    known = codes.select(F.col("code").alias(code_col)).where(F.col(code_col).isNotNull()).distinct()
    return silver.where(F.col(code_col).isNotNull()).join(known, code_col, "left_anti")


def silver_count_checks() -> list[Check]:
    """The Silver checks that count rows by their own fields."""
    warn_nulls = {"bairro_raw"}
    lo_year, hi_year = config.CONSTRUCTION_YEAR_RANGE
    lo_share, hi_share = config.SHARE_RANGE
    return [
        *[Check(f"not_null_{c}", count_nulls(c), "warn" if c in warn_nulls else "fail")
          for c in ["transaction_id", "sql_cadastro", "bairro_raw", "bairro_normalized", "valor_transacao",
                    "data_transacao", "month_year", "source_sheet", "ingested_at"]],
        Check("amount_positive", count_violations(F.col("valor_transacao") > 0)),
        Check("built_area_non_negative", count_violations(F.col("area_construida_m2") >= 0)),
        Check("price_per_m2_positive", count_violations(F.col("price_per_m2") > 0), "warn"),
        Check("share_in_range", count_violations(F.col("proporcao_transmitida_pct").between(lo_share, hi_share)),
              "warn"),
        Check("construction_year_in_range", count_violations(F.col("acc_iptu").between(lo_year, hi_year))),
    ]


def code_checks(use_table: DataFrame, standard_table: DataFrame) -> list[tuple[Check, str, DataFrame]]:
    """The Silver checks against the code tables: check, column, table of codes."""
    return [(Check("use_code_known", rule="warn"), "uso_codigo", use_table),
            (Check("standard_code_known", rule="warn"), "padrao_codigo", standard_table)]


def check_silver_transactions(silver: DataFrame, use_table: DataFrame, standard_table: DataFrame) -> DataFrame:
    """Silver checks: required fields, unique id, value ranges and code membership."""
    results = [run_checks(silver, "silver", silver_count_checks()),
               single_check(repeated_values(silver, ["transaction_id"]), "silver", REPEATED_SILVER_ID)]
    for check, col, table in code_checks(use_table, standard_table):
        results.append(single_check(unknown_codes(silver, col, table).agg(F.count("*")), "silver", check))
    return union_all(results)


def _months_missing(child: DataFrame, monthly: DataFrame) -> DataFrame:
    months = monthly.select("month_year").where(F.col("month_year").isNotNull()).distinct()
    return child.where(F.col("month_year").isNotNull()).join(months, "month_year", "left_anti")


def check_gold_tables(monthly: DataFrame, ranking: DataFrame, unit_price: DataFrame) -> DataFrame:
    """Gold checks: required fields, unique ids, positive counts and medians,
    months present in the monthly table, change range."""
    def not_null(cols):
        return [Check(f"not_null_{c}", count_nulls(c)) for c in cols]

    out = []
    out.append(run_checks(monthly, "monthly", not_null(["monthly_summary_id", "month_year", "transaction_count"]) + [
        Check("count_positive", count_violations(F.col("transaction_count") >= 1)),
        Check("median_price_positive", count_violations(F.col("kpi_median_price") > 0)),
        Check("median_price_per_m2_positive", count_violations(F.col("kpi_median_price_per_m2") > 0)),
    ]))
    out.append(single_check(repeated_values(monthly, ["monthly_summary_id"]), "monthly",
                            Check("unique_monthly_summary_id", F.lit(0))))
    lo, hi = config.PRICE_CHANGE_RANGE
    out.append(run_checks(ranking, "ranking", not_null(
        ["neighborhood_month_id", "bairro_normalized", "month_year", "transaction_count"]) + [
        Check("count_positive", count_violations(F.col("transaction_count") >= 1)),
        Check("price_change_in_range", count_violations(F.col("kpi_mom_price_change_pct").between(lo, hi)), "warn"),
    ]))
    out.append(single_check(repeated_values(ranking, ["neighborhood_month_id"]), "ranking",
                            Check("unique_neighborhood_month_id", F.lit(0))))
    out.append(single_check(_months_missing(ranking, monthly).agg(F.count("*")), "ranking",
                            Check("month_in_monthly", F.lit(0), "warn")))
    out.append(run_checks(unit_price, "unit_price", not_null(
        ["price_m2_id", "bairro_normalized", "uso_desc", "month_year", "transaction_count"]) + [
        Check("median_price_per_m2_positive", count_violations(F.col("kpi_median_price_per_m2") > 0), "warn"),
    ]))
    out.append(single_check(repeated_values(unit_price, ["price_m2_id"]), "unit_price",
                            Check("unique_price_m2_id", F.lit(0))))
    out.append(single_check(_months_missing(unit_price, monthly).agg(F.count("*")), "unit_price",
                            Check("month_in_monthly", F.lit(0), "warn")))
    return union_all(out)


def check_code_table(table: DataFrame, table_name: str) -> DataFrame:
    """Code present, code unique, label present for one (code, label, category) table."""
    return run_checks(table, table_name, [Check("not_null_code", count_nulls("code")),
                                          Check("not_null_label", count_nulls("label"))]).unionByName(
        single_check(repeated_values(table, ["code"]), table_name, Check("unique_code", F.lit(0))))


def check_code_tables(use_table: DataFrame, standard_table: DataFrame) -> DataFrame:
    return check_code_table(use_table, "use_codes").unionByName(check_code_table(standard_table, "standard_codes"))


def privacy_guard(df: DataFrame) -> DataFrame:
    """One row per restricted column: present (case-insensitive name match) and pass/fail.

    Only the schema is inspected; no data is read.
    """
    names = {c.lower() for c in df.columns}
    rows = [(c, c.lower() in names, "fail" if c.lower() in names else "pass") for c in config.RESTRICTED_FIELDS]
    return df.sparkSession.createDataFrame(rows, "column_name string, present boolean, status string")


def privacy_results(guard: DataFrame) -> DataFrame:
    """The privacy guard in check-result shape, for the gate."""
    return guard.select(F.lit("raw").alias("table_name"), F.concat(F.lit("privacy_"), "column_name").alias("check_name"),
                        F.col("present").cast("double").alias("observed"), "status")


def last_loaded(raw: DataFrame) -> DataFrame:
    """Exactly one row: the greatest ingestion time (NULL when empty) and the row count."""
    return raw.agg(F.max("ingested_at").alias("last_ingested_at"), F.count("*").alias("raw_rows"))


def quality_gate(results: DataFrame) -> DataFrame:
    """Roll check results up to one verdict: fail if any fails, else warn if any warns, else pass."""
    agg = results.agg(F.count("*").alias("checks"),
                      F.count_if(F.col("status") == "warn").alias("warnings"),
                      F.count_if(F.col("status") == "fail").alias("failures"))
    status = F.when(F.col("failures") > 0, "fail").when(F.col("warnings") > 0, "warn").otherwise("pass")
    return agg.select(status.alias("status"), "checks", "warnings", "failures")


class QualityGateFailed(RuntimeError):
    """Raised when the gate's verdict is 'fail'; the refresh stops before publishing."""


def enforce(gate: DataFrame) -> dict:
    """Collect the one-row verdict and raise when it fails."""
    row = gate.first().asDict()
    if row["status"] == "fail":
        raise QualityGateFailed(f"quality gate failed: {row}")
    return row
