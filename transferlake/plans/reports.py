"""Report jobs: each takes a session and the folder of delivered tables and
returns the answer as a DataFrame, built from the layered plans.

These are the entry points a scheduler or notebook calls; parameters
default to the dashboard's defaults (all months, support filter on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transferlake import config
from transferlake.operators import conform, explore, gold, influence, load, mix, profile, quality, resale, revisions, variants
from transferlake.plans.layers import DEFAULT_CHECK_TIME, Layers


def layers(spark: SparkSession, tables_dir: str, **kw) -> Layers:
    return Layers.from_dir(spark, tables_dir, **kw)


def load_transfer_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw transaction table: month sheets, latest delivery per sheet, cleaned cells."""
    return layers(spark, tables_dir).raw


def typed_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows typed leniently, keeping positive amounts with valid dates."""
    return layers(spark, tables_dir).typed


def rejected_transfer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows dropped by typing, with the reason."""
    return conform.rejected_transfer_rows(layers(spark, tables_dir).raw)


def load_postal_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned postal lookup."""
    return layers(spark, tables_dir).postal_lookup


def postal_name_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One neighborhood name per postal code."""
    return layers(spark, tables_dir).postal_names


def load_code_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both code tables with codes as text."""
    return layers(spark, tables_dir).code_tables


def build_silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Silver fact, repeats kept."""
    return layers(spark, tables_dir).silver


def normalize_neighborhood_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct source neighborhood texts with their canonical names."""
    return conform.normalize_neighborhood_names(layers(spark, tables_dir).silver)


def build_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-wide monthly Gold table."""
    return layers(spark, tables_dir).monthly


def build_neighborhood_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood-by-month Gold table with changes."""
    return layers(spark, tables_dir).ranking


def build_unit_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood-by-use-by-month unit-price Gold table."""
    return layers(spark, tables_dir).unit_price


def neighborhood_calendar_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood changes that are NULL after a missing calendar month."""
    return gold.calendar_changes(layers(spark, tables_dir).ranking)


def neighborhood_ranking_full_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking over fully cleaned names (all accents, spaces and abbreviations)."""
    return layers(spark, tables_dir, name_mode="full").ranking


def default_ranking_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month the ranking shows by default."""
    return explore.default_ranking_month(layers(spark, tables_dir).ranking)


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 neighborhoods by price change in the default month."""
    return explore.top_movers(layers(spark, tables_dir).ranking)


def neighborhood_appreciation_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From raw drops: the 20 neighborhoods that appreciated most in the latest month with changes."""
    return explore.top_movers(layers(spark, tables_dir).ranking, metric="price",
                              n=config.TOP_MOVERS_DEFAULT, support=config.MIN_SUPPORT)


def ranking_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking table in display order, all months, support filter on."""
    return explore.ranking_table(layers(spark, tables_dir).ranking)


def report_ranking_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking table as formatted Portuguese report text."""
    return explore.report_ranking_export(explore.ranking_table(layers(spark, tables_dir).ranking))


def city_trend_in_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City-wide monthly trend over all months."""
    return explore.city_trend_in_range(layers(spark, tables_dir).monthly)


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures over all months."""
    return explore.headline_kpis(layers(spark, tables_dir).monthly)


def dimension_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selectable months, neighborhoods and uses."""
    lay = layers(spark, tables_dir, materialize=True)
    return explore.dimension_members(lay.monthly, lay.ranking, lay.unit_price)


def top_neighborhoods_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default drill-down selection: the 3 neighborhoods with most priced transactions."""
    return explore.top_neighborhoods_by_volume(layers(spark, tables_dir).unit_price)


def drilldown_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit-price series for the default drill-down selection."""
    return explore.drilldown_series(layers(spark, tables_dir).unit_price)


def latest_use_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses compared in the latest month of the default drill-down."""
    return explore.latest_use_slice(explore.drilldown_series(layers(spark, tables_dir).unit_price))


def rank_by_unit_price_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhoods of the latest month by median unit price."""
    return explore.rank_by_unit_price_level(layers(spark, tables_dir).ranking)


def flag_unreliable_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking rows with reliability flags."""
    return explore.flag_unreliable_changes(layers(spark, tables_dir).ranking)


def _code_tables(lay: Layers):
    return (conform.code_table(lay.inputs.use_codes, "use"),
            conform.code_table(lay.inputs.standard_codes, "standard"))


def check_raw_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-table checks at the fixed check time."""
    return quality.check_raw_transfers(layers(spark, tables_dir).raw, DEFAULT_CHECK_TIME)


def check_silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver checks."""
    lay = layers(spark, tables_dir)
    return quality.check_silver_transactions(lay.silver, *_code_tables(lay))


def check_gold_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold checks over the three tables."""
    lay = layers(spark, tables_dir, materialize=True)
    return quality.check_gold_tables(lay.monthly, lay.ranking, lay.unit_price)


def check_code_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code-table checks."""
    return quality.check_code_tables(*_code_tables(layers(spark, tables_dir)))


def privacy_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restricted registry columns in the raw table's schema."""
    return quality.privacy_guard(layers(spark, tables_dir).raw)


def all_check_results(lay: Layers, now: str = DEFAULT_CHECK_TIME) -> DataFrame:
    """Every check result of one load, in check-result shape."""
    use, std = _code_tables(lay)
    return quality.union_all([
        quality.privacy_results(quality.privacy_guard(lay.raw)),
        quality.check_raw_transfers(lay.raw_kept, now),
        quality.check_silver_transactions(lay.silver_kept, use, std),
        quality.check_gold_tables(lay.monthly, lay.ranking, lay.unit_price),
        quality.check_code_tables(use, std),
    ])


def quality_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gate verdict over all checks of the load."""
    return quality.quality_gate(all_check_results(layers(spark, tables_dir, materialize=True)))


def repeated_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids on more than one Silver row."""
    return profile.repeated_transaction_ids(layers(spark, tables_dir).silver)


def duplicate_transfer_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated raw composite keys."""
    return profile.duplicate_transfer_groups(layers(spark, tables_dir).raw)


def unmatched_code_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver codes unknown to the code tables."""
    lay = layers(spark, tables_dir)
    return profile.unmatched_code_rows(lay.silver, *_code_tables(lay))


def gold_month_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows whose month is missing from the monthly table."""
    lay = layers(spark, tables_dir, materialize=True)
    return profile.gold_month_orphans(lay.monthly, lay.ranking, lay.unit_price)


def check_count_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Neighborhood and priced counts against the city count per month."""
    lay = layers(spark, tables_dir, materialize=True)
    return profile.check_count_rollup(lay.monthly, lay.ranking, lay.unit_price)


def check_sheet_row_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row floor per loaded sheet."""
    return profile.check_sheet_row_floor(layers(spark, tables_dir).raw)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every Silver column."""
    return profile.null_profile(layers(spark, tables_dir).silver)


def property_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct properties and ids against rows per month."""
    return profile.property_key_profile(layers(spark, tables_dir).silver)


def sheet_month_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction months touched by each load sheet."""
    return profile.sheet_month_spread(layers(spark, tables_dir).silver)


def name_split_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical names the default cleaning splits apart."""
    return profile.name_split_candidates(layers(spark, tables_dir).silver)


def layer_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows through the layers and the origin of neighborhood names."""
    lay = layers(spark, tables_dir, materialize=True)
    return profile.layer_funnel(lay.raw, lay.silver_kept, lay.monthly, lay.ranking, lay.unit_price)


def postal_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal codes naming more than one neighborhood."""
    return profile.postal_name_conflicts(layers(spark, tables_dir).postal_lookup)


def sheet_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered sheet before loading."""
    lay = layers(spark, tables_dir)
    return profile.sheet_inventory(lay.inputs.transfer_rows, lay.inputs.sheet_headers)


def sheet_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header sets of delivered month sheets against the expected headers."""
    return profile.sheet_schema_drift(layers(spark, tables_dir).inputs.sheet_headers)


def check_code_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digit-only codes and garbled-encoding checks on Silver."""
    return profile.check_code_values(layers(spark, tables_dir).silver)


def known_fault_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known faults of the load."""
    lay = layers(spark, tables_dir, materialize=True)
    return profile.known_fault_profile(lay.silver_kept, lay.inputs.sheet_headers, lay.ranking, _code_tables(lay)[0])


def dedupe_silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One Silver row per transaction id."""
    return profile.dedupe_silver_transactions(layers(spark, tables_dir).silver)


def monthly_summary_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly summary after removing repeated ids."""
    lay = layers(spark, tables_dir)
    deduped = profile.dedupe_silver_transactions(lay.silver)
    return profile.monthly_summary_deduplicated(lay.silver, gold.build_monthly_summary(deduped, lay.run_time))


def approx_neighborhood_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate neighborhood monthly medians from quantile sketches."""
    return profile.approx_neighborhood_medians(layers(spark, tables_dir).silver)


def approx_distinct_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct properties per month."""
    return profile.approx_distinct_properties(layers(spark, tables_dir).silver)


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows deleted and inserted per sheet as the drops apply one after another."""
    inputs = layers(spark, tables_dir).inputs
    return load.load_audit(inputs.transfer_rows, inputs.sheet_headers)


def last_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest ingestion time in the raw table and its row count."""
    return quality.last_loaded(layers(spark, tables_dir).raw)


def reconcile_gold_to_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold recomputed from Silver against the Gold tables of the same load."""
    lay = layers(spark, tables_dir, materialize=True)
    return profile.reconcile_layers(lay.silver_kept, lay.monthly, lay.ranking, lay.unit_price)


def neighborhood_use_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each use's share of a neighborhood's priced transactions per month."""
    return explore.neighborhood_use_mix(layers(spark, tables_dir).unit_price)


def resale_appreciation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appreciation per neighborhood, from properties sold more than once."""
    return resale.resale_appreciation(layers(spark, tables_dir).silver)


def appreciation_by_property_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Medians and changes per neighborhood, use and construction standard, with all subtotals."""
    return layers(spark, tables_dir).property_types


def figure_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published neighborhood figures that a later drop revised."""
    lay = layers(spark, tables_dir)
    return revisions.figure_revisions(lay.silver_history, load.delivery_periods(lay.inputs.sheet_headers))


def sheet_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each redelivered sheet corrected, transfer by transfer."""
    inputs = layers(spark, tables_dir).inputs
    return revisions.sheet_corrections(load.load_every_delivery(inputs.transfer_rows, inputs.sheet_headers),
                                       load.delivery_periods(inputs.sheet_headers))


def repeat_sales_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A city-wide monthly price index from properties sold more than once."""
    return resale.repeat_sales_index(layers(spark, tables_dir).silver)


def mix_adjusted_appreciation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly price ratios per neighborhood at a constant mix of property types."""
    return mix.mix_adjusted_appreciation(layers(spark, tables_dir).silver)


def reentered_transfers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers entered more than once over all deliveries, also with a slip in one field."""
    return variants.reentered_transfers(layers(spark, tables_dir).silver_history)


def neighborhood_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misspelled and garbled neighborhood names with the name to prefer."""
    return variants.neighborhood_name_variants(layers(spark, tables_dir).silver)


def single_sale_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each neighborhood's monthly price change survives leaving out any one sale."""
    lay = layers(spark, tables_dir, materialize=True)
    return influence.single_sale_influence(lay.silver_kept, lay.ranking)
