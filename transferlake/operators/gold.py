"""Gold tables: city-wide monthly summary, neighborhood ranking, unit prices.

Each table reads Silver once, to count its values per group; counts, sums,
means and medians all follow from those value counts. The ranking adds one
window over the small aggregated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlake import config
from transferlake.functions.keys import surrogate_key
from transferlake.functions.numeric import relative_change_pct, to_cents
from transferlake.operators.medians import ALL_GROUPS, roll_up, statistics, value_counts
from transferlake.session import run_timestamp

MONTHLY_COLUMNS = ["monthly_summary_id", "month_year", "transaction_count", "total_value_brl",
                   "kpi_median_price", "kpi_median_price_per_m2", "avg_price_per_m2", "created_at"]
RANKING_COLUMNS = ["neighborhood_month_id", "bairro_normalized", "month_year", "transaction_count",
                   "kpi_median_price", "kpi_median_price_per_m2", "kpi_mom_price_change_pct",
                   "kpi_mom_price_per_m2_change_pct", "created_at"]
UNIT_PRICE_COLUMNS = ["price_m2_id", "bairro_normalized", "uso_desc", "month_year", "transaction_count",
                      "kpi_median_price_per_m2", "kpi_avg_price_per_m2", "created_at"]


def cents_to_price(median_cents: F.Column) -> F.Column:
    """A median in cents (double) as DECIMAL(18,2), truncated toward zero to the cent."""
    return (median_cents.cast("long").cast("decimal(20,0)") / F.lit(100)).cast("decimal(18,2)")


def _price_counts(silver: DataFrame, keys: list[str], sums: tuple[str, ...] = ()) -> DataFrame:
    # Whole cents make the mean of two middle values exact.
    return value_counts(silver, keys, {"price": to_cents(F.col("valor_transacao")), "unit_price": to_cents(F.col("price_per_m2"))}, sums)


def _median_columns() -> list[F.Column]:
    return [F.col("price_rows").alias("transaction_count"), cents_to_price(F.col("price")).alias("kpi_median_price"),
            (F.col("unit_price") / 100.0).alias("kpi_median_price_per_m2")]


def _mean_unit_price() -> F.Column:
    total = (F.col("unit_price_total") / F.lit(100)).cast("decimal(38,2)")
    return F.try_divide(total.cast("double"), F.col("unit_price_rows").cast("double"))


def build_monthly_summary(silver: DataFrame, run_time) -> DataFrame:
    """One row per month: count, exact total, truncated median price, median and mean unit price."""
    found = statistics(_price_counts(silver, ["month_year"], ("price", "unit_price")), ["month_year"], ["price", "unit_price"])
    count, price, unit_price = _median_columns()
    return found.select(
        surrogate_key(F.col("month_year")).alias("monthly_summary_id"), "month_year", count,
        (F.col("price_total") / F.lit(100)).cast("decimal(38,2)").alias("total_value_brl"),
        price, unit_price, _mean_unit_price().alias("avg_price_per_m2"), run_timestamp(run_time).alias("created_at"))


def segment_month_summary(silver: DataFrame, segment: str = "bairro_normalized") -> DataFrame:
    """Per (segment, month): count, truncated median price and median unit price."""
    keys = [segment, "month_year"]
    return statistics(_price_counts(silver, keys), keys, ["price", "unit_price"]).select(*keys, *_median_columns())


def with_observed_changes(summary: DataFrame, *segment: str) -> DataFrame:
    """Changes against the segment's previous observed month (gaps skipped); a segment is a neighborhood by default."""
    w = Window.partitionBy(*(segment or ["bairro_normalized"])).orderBy("month_year")
    return summary.select(
        "*",
        relative_change_pct(F.col("kpi_median_price"), F.lag("kpi_median_price").over(w))
        .alias("kpi_mom_price_change_pct"),
        relative_change_pct(F.col("kpi_median_price_per_m2"), F.lag("kpi_median_price_per_m2").over(w))
        .alias("kpi_mom_price_per_m2_change_pct"))


def build_neighborhood_ranking(silver: DataFrame, run_time) -> DataFrame:
    """One row per (neighborhood, month) with medians and changes against the previous observed month."""
    ranked = with_observed_changes(segment_month_summary(silver))
    return ranked.select(
        surrogate_key(F.col("bairro_normalized"), F.col("month_year")).alias("neighborhood_month_id"),
        "bairro_normalized", "month_year", "transaction_count", "kpi_median_price",
        "kpi_median_price_per_m2", "kpi_mom_price_change_pct", "kpi_mom_price_per_m2_change_pct",
        run_timestamp(run_time).alias("created_at"))


def build_unit_price_summary(silver: DataFrame, run_time) -> DataFrame:
    """One row per (neighborhood, use, month) over priced rows: median and mean unit price."""
    keys = ["bairro_normalized", "uso_desc", "month_year"]
    uses = silver.withColumn("uso_desc", F.coalesce(F.col("uso_desc"), F.lit(config.UNKNOWN_USE)))
    counts = value_counts(uses, keys, {"unit_price": to_cents(F.col("price_per_m2"))}, ("unit_price",))
    return statistics(counts, keys, ["unit_price"]).select(
        surrogate_key(*[F.col(k) for k in keys]).alias("price_m2_id"), *keys, F.col("unit_price_rows").alias("transaction_count"),
        (F.col("unit_price") / 100.0).alias("kpi_median_price_per_m2"), _mean_unit_price().alias("kpi_avg_price_per_m2"),
        run_timestamp(run_time).alias("created_at"))


PROPERTY_TYPE_KEYS = ["bairro_normalized", "uso_categoria", "padrao_categoria"]


def build_property_type_summary(silver: DataFrame) -> DataFrame:
    """Medians and month-over-month changes per neighborhood, use and construction standard, with all subtotals.

    A NULL key means all of its values; rows of Silver without a category
    count as ``UNKNOWN``. Subtotals come from the value counts of the finest
    grouping, so Silver is read once for all eight groupings.
    """
    known = silver.withColumns({c: F.coalesce(F.col(c), F.lit(config.UNKNOWN_USE)) for c in PROPERTY_TYPE_KEYS[1:]})
    counts = roll_up(_price_counts(known, [*PROPERTY_TYPE_KEYS, "month_year"]), PROPERTY_TYPE_KEYS, ["month_year"])
    keys = [*PROPERTY_TYPE_KEYS, "month_year", ALL_GROUPS]
    found = statistics(counts, keys, ["price", "unit_price"]).select(*keys, *_median_columns())
    return with_observed_changes(found, *PROPERTY_TYPE_KEYS, ALL_GROUPS).drop(ALL_GROUPS)


def previous_calendar_month(month_year: F.Column) -> F.Column:
    """The YYYY-MM string of the calendar month before ``month_year``."""
    first_day = F.to_date(F.concat(month_year, F.lit("-01")))
    return F.date_format(F.add_months(first_day, -1), "yyyy-MM")


def calendar_changes(ranking: DataFrame) -> DataFrame:
    """Changes against the immediately preceding calendar month; NULL after a missing month."""
    w = Window.partitionBy("bairro_normalized").orderBy("month_year")
    prior = ranking.select(
        "bairro_normalized", "month_year", "kpi_median_price", "kpi_median_price_per_m2",
        F.lag("month_year").over(w).alias("_lag_month"),
        F.lag("kpi_median_price").over(w).alias("_lag_price"),
        F.lag("kpi_median_price_per_m2").over(w).alias("_lag_m2"))
    adjacent = F.col("_lag_month") == previous_calendar_month(F.col("month_year"))
    return prior.select(
        "bairro_normalized", "month_year",
        F.when(adjacent, relative_change_pct(F.col("kpi_median_price"), F.col("_lag_price")))
        .alias("calendar_price_change_pct"),
        F.when(adjacent, relative_change_pct(F.col("kpi_median_price_per_m2"), F.col("_lag_m2")))
        .alias("calendar_price_per_m2_change_pct"))
