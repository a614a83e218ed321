"""Each report job equals its reference SQL on the delivered tables."""

from __future__ import annotations

import pytest

from transferlake.plans import report_sql, reports

from .compare import assert_same, duck

CASES = [
    ("load_transfer_sheets", report_sql.RAW_TRANSACTIONS_SQL),
    ("typed_transfers", report_sql.TYPED_TRANSFERS_SQL),
    ("rejected_transfer_rows", report_sql.REJECTED_ROWS_SQL),
    ("load_postal_lookup", report_sql.POSTAL_LOOKUP_SQL),
    ("postal_name_lookup", report_sql.POSTAL_NAMES_SQL),
    ("load_code_tables", report_sql.CODE_TABLES_SQL),
    ("build_silver_transactions", report_sql.SILVER_TRANSACTIONS_SQL),
    ("normalize_neighborhood_names", report_sql.NEIGHBORHOOD_NAMES_SQL),
    ("build_monthly_summary", report_sql.MONTHLY_SUMMARY_SQL),
    ("build_neighborhood_ranking", report_sql.NEIGHBORHOOD_RANKING_SQL),
    ("build_unit_price_summary", report_sql.UNIT_PRICE_SUMMARY_SQL),
    ("neighborhood_calendar_change", report_sql.CALENDAR_CHANGE_SQL),
    ("default_ranking_month", report_sql.DEFAULT_MONTH_SQL),
    ("top_movers", report_sql.TOP_MOVERS_SQL),
    ("neighborhood_appreciation_latest", report_sql.NEIGHBORHOOD_APPRECIATION_SQL),
    ("ranking_table", report_sql.RANKING_TABLE_SQL),
    ("report_ranking_export", report_sql.REPORT_EXPORT_SQL),
    ("city_trend_in_range", report_sql.CITY_TREND_SQL),
    ("headline_kpis", report_sql.HEADLINE_KPIS_SQL),
    ("dimension_members", report_sql.DIMENSION_MEMBERS_SQL),
    ("top_neighborhoods_by_volume", report_sql.TOP_BY_VOLUME_SQL),
    ("drilldown_series", report_sql.DRILLDOWN_SERIES_SQL),
    ("latest_use_slice", report_sql.LATEST_USE_SLICE_SQL),
    ("rank_by_unit_price_level", report_sql.RANK_BY_LEVEL_SQL),
    ("flag_unreliable_changes", report_sql.FLAG_UNRELIABLE_SQL),
    ("check_raw_transfers", report_sql.CHECK_RAW_SQL),
    ("check_silver_transactions", report_sql.CHECK_SILVER_SQL),
    ("check_gold_tables", report_sql.CHECK_GOLD_SQL),
    ("check_code_tables", report_sql.CHECK_CODE_TABLES_SQL),
    ("privacy_guard", report_sql.PRIVACY_GUARD_SQL),
    ("quality_gate", report_sql.QUALITY_GATE_SQL),
    ("last_loaded", report_sql.LAST_LOADED_SQL),
    ("duplicate_transfer_groups", report_sql.DUPLICATE_GROUPS_SQL),
    ("repeated_transaction_ids", report_sql.REPEATED_IDS_SQL),
    ("unmatched_code_rows", report_sql.UNMATCHED_CODES_SQL),
    ("gold_month_orphans", report_sql.GOLD_MONTH_ORPHANS_SQL),
    ("check_count_rollup", report_sql.COUNT_ROLLUP_SQL),
    ("check_sheet_row_floor", report_sql.SHEET_ROW_FLOOR_SQL),
    ("null_profile", report_sql.NULL_PROFILE_SQL),
    ("property_key_profile", report_sql.PROPERTY_KEY_PROFILE_SQL),
    ("sheet_month_spread", report_sql.SHEET_MONTH_SPREAD_SQL),
    ("layer_funnel", report_sql.LAYER_FUNNEL_SQL),
    ("postal_name_conflicts", report_sql.POSTAL_CONFLICTS_SQL),
    ("sheet_inventory", report_sql.SHEET_INVENTORY_SQL),
    ("sheet_schema_drift", report_sql.SCHEMA_DRIFT_SQL),
    ("check_code_values", report_sql.CODE_VALUES_SQL),
    ("known_fault_profile", report_sql.KNOWN_FAULTS_SQL),
    ("load_audit", report_sql.LOAD_AUDIT_SQL),
    ("neighborhood_use_mix", report_sql.NEIGHBORHOOD_USE_MIX_SQL),
    ("resale_appreciation", report_sql.RESALE_APPRECIATION_SQL),
    ("appreciation_by_property_type", report_sql.APPRECIATION_BY_PROPERTY_TYPE_SQL),
    ("figure_revisions", report_sql.FIGURE_REVISIONS_SQL),
    ("single_sale_influence", report_sql.SINGLE_SALE_INFLUENCE_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, request, which, name, sql):
    tables = request.getfixturevalue(which)
    df = getattr(reports, name)(spark, tables)
    assert_same(df, duck(tables), sql)
