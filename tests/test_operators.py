"""Operator behavior on small built tables: medians, changes, loading rules, checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from transferlake import config
from transferlake.operators import conform, gold, load, medians, profile, quality
from transferlake.plans.layers import Layers


def silver_rows(spark, rows):
    """Minimal Silver-shaped rows: (name, month, amount, unit price)."""
    df = spark.createDataFrame(rows, "bairro_normalized string, month_year string, valor_transacao decimal(18,2), "
                                     "price_per_m2 double")
    return df.withColumn("uso_desc", F.lit("RESIDENCIA"))


def test_decimal_median_truncates(spark):
    s = silver_rows(spark, [("A", "2026-01", Decimal("1.00"), 1.0), ("A", "2026-01", Decimal("1.03"), None)])
    row = gold.build_monthly_summary(s, "2026-05-10 00:00:00").first()
    assert row.kpi_median_price == Decimal("1.01")
    assert row.kpi_median_price_per_m2 == 1.0 and row.avg_price_per_m2 == 1.0
    assert row.transaction_count == 2 and row.total_value_brl == Decimal("2.03")


def test_published_month_over_month_example(spark):
    # The worked example: medians 850000, 892500, 875000 and 8200, 8650, 8500 per m2.
    s = silver_rows(spark, [("VILA MADALENA", "2026-01", Decimal("850000"), 8200.0),
                            ("VILA MADALENA", "2026-02", Decimal("892500"), 8650.0),
                            ("VILA MADALENA", "2026-03", Decimal("875000"), 8500.0)])
    rows = gold.build_neighborhood_ranking(s, "2026-05-10 00:00:00").orderBy("month_year").collect()
    assert [r.kpi_mom_price_change_pct for r in rows] == [None, 5.0, -1.9608]
    assert [r.kpi_mom_price_per_m2_change_pct for r in rows] == [None, 5.4878, -1.7341]
    assert rows[0].neighborhood_month_id == "948b040b1d9b5c0e1d384c0dc2994fac"


def test_gap_skipped_by_default_and_null_by_calendar(spark):
    s = silver_rows(spark, [("A", "2026-01", Decimal("100"), 10.0), ("A", "2026-03", Decimal("110"), 11.0),
                            ("A", "2025-12", Decimal("50"), 5.0)])
    ranking = gold.build_neighborhood_ranking(s, "2026-05-10 00:00:00")
    observed = {r.month_year: r.kpi_mom_price_change_pct for r in ranking.collect()}
    assert observed == {"2025-12": None, "2026-01": 100.0, "2026-03": 10.0}
    cal = {r.month_year: r.calendar_price_change_pct for r in gold.calendar_changes(ranking).collect()}
    assert cal == {"2025-12": None, "2026-01": 100.0, "2026-03": None}


@pytest.mark.parametrize("n", [1, 2, 3, 7, 50, 501])
def test_medians_equal_percentile(spark, n):
    import random

    rnd = random.Random(n)
    rows = [("G%d" % (i % 3), float(rnd.choice([1, 2, 2, 3, 1000, -5, rnd.randint(0, 10**8)]))) for i in range(n)]
    rows += [("HOT", float(rnd.randint(0, 50))) for _ in range(n * 3)] + [("NULLS", None)]
    df = spark.createDataFrame(rows, "k string, v double").withColumn("w", F.col("v") * 3)
    got = {r.k: (r.m, r.x) for r in medians.exact_medians(df, ["k"], {"m": "v", "x": "w"}).collect()}
    expected = df.groupBy("k").agg(F.percentile("v", 0.5).alias("m"), F.percentile("w", 0.5).alias("x")).collect()
    assert got == {r.k: (r.m, r.x) for r in expected if r.m is not None}


def _drop_tables(spark):
    t1, t2 = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    cells = config.ALL_CELL_FIELDS

    def row(file, sheet, num, at, **vals):
        return (file, sheet, num, at, *[vals.get(c) for c in cells])

    rows = [row("a.xlsx", "JAN-2026", 2, t1, sql_cadastro=" 1 ", valor_transacao="10"),
            row("b.xlsx", "JAN-2026", 2, t1, sql_cadastro="2", valor_transacao="20"),
            row("a.xlsx", "FEV-2026", 2, t1, sql_cadastro="3", cartorio_de_registro="secret"),
            row("a.xlsx", "FEV-2026", 3, t1),
            row("a.xlsx", "FEV-2026", 4, t1, bairro="\t "),
            row("a.xlsx", "LEIAME", 2, t1, sql_cadastro="notes"),
            row("c.xlsx", "FEV-2026", 2, t2, sql_cadastro="4")]
    schema = ("drop_file string, sheet_name string, row_num bigint, dropped_at timestamp, "
              + ", ".join(f"{c} string" for c in cells))
    transfer_rows = spark.createDataFrame(rows, schema)
    heads = [("a.xlsx", "JAN-2026", 1, "CEP", t1), ("b.xlsx", "JAN-2026", 1, "CEP", t1),
             ("a.xlsx", "FEV-2026", 1, "CEP", t1), ("a.xlsx", "LEIAME", 1, None, t1),
             ("c.xlsx", "FEV-2026", 1, "CEP", t2), ("c.xlsx", "JAN-2026", 1, "CEP", t2)]
    sheet_headers = spark.createDataFrame(heads, "drop_file string, sheet_name string, position int, header string, "
                                                 "dropped_at timestamp")
    return transfer_rows, sheet_headers


def test_latest_delivery_replaces_sheet(spark):
    transfer_rows, sheet_headers = _drop_tables(spark)
    raw = load.load_transfer_sheets(transfer_rows, sheet_headers, "2026-05-10 00:00:00")
    assert "cartorio_de_registro" not in raw.columns and "matricula_do_imovel" not in raw.columns
    got = sorted((r.source_sheet, r.sql_cadastro) for r in raw.collect())
    # JAN-2026 is emptied by the second drop; FEV-2026 keeps only the second drop's row.
    assert got == [("FEV-2026", "4")]
    audit = {(r.dropped_at.month, r.source_sheet): (r.rows_deleted, r.rows_inserted, r.table_rows)
             for r in load.load_audit(transfer_rows, sheet_headers).collect()}
    assert audit == {(2, "JAN-2026"): (0, 2, 4), (2, "FEV-2026"): (0, 2, 4),
                     (3, "FEV-2026"): (2, 1, 1), (3, "JAN-2026"): (2, 0, 1)}


def test_first_drop_cleaning(spark):
    transfer_rows, sheet_headers = _drop_tables(spark)
    first = sheet_headers.where(F.col("dropped_at") < dt.datetime(2026, 3, 1))
    raw = load.load_transfer_sheets(transfer_rows.where(F.col("dropped_at") < dt.datetime(2026, 3, 1)), first,
                                    "2026-05-10 00:00:00")
    got = sorted(((r.source_sheet, r.sql_cadastro or "", r.bairro) for r in raw.collect()))
    # The all-NULL row is skipped; the white-space-only row stays with NULL cells.
    assert got == [("FEV-2026", "", None), ("FEV-2026", "3", None), ("JAN-2026", "1", None), ("JAN-2026", "2", None)]


def test_checks_catch_planted_faults(spark):
    raw = spark.createDataFrame(
        [("1", "x", "10", "2026-01-01", "JAN-2026", dt.datetime(2026, 1, 1), "B"),
         ("1", "x", "10", "2026-01-01", "JAN-2026", dt.datetime(2026, 1, 1), None),
         (None, "x", "10", "2026-01-01", "JAN-2026", dt.datetime(2026, 1, 1), "B")],
        "sql_cadastro string, natureza_transacao string, valor_transacao string, data_transacao string, "
        "source_sheet string, ingested_at timestamp, bairro string")
    res = {r.check_name: (r.observed, r.status) for r in quality.check_raw_transfers(raw, "2026-02-04 00:00:00").collect()}
    assert res["monthly_load_freshness"] == (34.0, "warn")
    assert res["min_rows_per_sheet"] == (3.0, "fail")
    assert res["not_null_sql_cadastro"] == (1.0, "fail")
    assert res["not_null_bairro"] == (1.0, "warn")
    assert res["bronze_composite_key_unique"] == (1.0, "warn")
    late = {r.check_name: r.status for r in quality.check_raw_transfers(raw, "2026-02-06 00:00:00").collect()}
    assert late["monthly_load_freshness"] == "fail"
    gate = quality.quality_gate(quality.check_raw_transfers(raw, "2026-01-02 00:00:00")).first()
    assert gate.status == "fail" and gate.checks == 11
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(quality.quality_gate(quality.check_raw_transfers(raw, "2026-01-02 00:00:00")))


def test_privacy_guard_reads_schema_only(spark):
    df = spark.createDataFrame([("a",)], "Cartorio_De_Registro string")
    got = {r.column_name: (r.present, r.status) for r in quality.privacy_guard(df).collect()}
    assert got == {"cartorio_de_registro": (True, "fail"), "matricula_do_imovel": (False, "pass")}


def test_repeated_ids_and_dedupe(spark):
    s = spark.createDataFrame([("t1", "p", 1), ("t1", "p", 1), ("t2", "q", 1), ("t2", "q", 2), ("t3", None, 3)],
                              "transaction_id string, sql_cadastro string, v int")
    s = s.withColumns({"month_year": F.lit("2026-01"), "source_sheet": F.lit("JAN-2026"),
                       "created_at": F.current_timestamp()})
    rep = {r.transaction_id: (r.occurrences, r.identical) for r in profile.repeated_transaction_ids(s).collect()}
    assert rep == {"t1": (2, True), "t2": (2, False)}
    deduped = profile.dedupe_silver_transactions(s)
    assert deduped.columns == s.columns and deduped.count() == 3
    assert deduped.where("transaction_id = 't2'").first().v == 1


def test_layers_invariants(spark, small_dir):
    lay = Layers.from_dir(spark, small_dir)
    assert lay.typed.count() == lay.silver.count()
    roll = profile.check_count_rollup(lay.monthly, lay.ranking, lay.unit_price)
    assert roll.where(~F.col("ok")).count() == 0
    assert profile.gold_month_orphans(lay.monthly, lay.ranking, lay.unit_price).count() == 0
    assert profile.reconcile_layers(lay.silver, lay.monthly, lay.ranking, lay.unit_price).count() == 0
    funnel = {r.stage: r.row_count for r in profile.layer_funnel(lay.raw, lay.silver, lay.monthly, lay.ranking,
                                                                  lay.unit_price).collect()}
    assert funnel["name_from_source"] + funnel["name_from_postal"] + funnel["name_default"] == funnel["silver"]
    assert funnel["silver"] <= funnel["raw"]


def test_views_union_and_code_csv(spark, small_dir, scratch):
    from transferlake.plans.layers import publish_views
    from transferlake.sources.postal_csv import read_code_csv

    lay = Layers.from_dir(spark, small_dir)
    names = publish_views(lay, "t_")
    assert spark.sql("SELECT count(*) FROM t_gold_monthly").first()[0] == lay.monthly.count()
    assert "t_silver" in names
    a = spark.createDataFrame([("1", "x")], "sql_cadastro string, bairro string")
    b = spark.createDataFrame([("2",)], "sql_cadastro string")
    both = load.union_batches([a, b, a])
    assert sorted((r.sql_cadastro, r.bairro) for r in both.collect()) == [("1", "x"), ("1", "x"), ("2", None)]
    path = f"{scratch}/uso.csv"
    with open(path, "w", encoding="utf-8") as f:
        # A small code table written for the test.
        f.write("uso_codigo,uso_descricao_canonical,uso_categoria\n010,RESIDENCIA,RESIDENCIAL\n10,\"LOJA, SALA\",COMERCIAL\n")
    codes = read_code_csv(spark, path, "use").collect()
    assert [(r.uso_codigo, r.uso_descricao_canonical) for r in codes] == [("010", "RESIDENCIA"), ("10", "LOJA, SALA")]


def test_silver_is_the_same_with_shuffled_lookups(spark, small_dir):
    expected = Layers.from_dir(spark, small_dir).silver.collect()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = Layers.from_dir(spark, small_dir).silver.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(str, shuffled)) == sorted(map(str, expected))


def test_reconcile_reports_planted_faults_as_decimal_text(spark, small_dir):
    lay = Layers.from_dir(spark, small_dir)
    month = lay.monthly.agg(F.max("month_year")).first()[0]
    wrong = lay.monthly.withColumn("kpi_median_price", F.when(F.col("month_year") == month, F.lit(12345678.5))
                                   .otherwise(F.col("kpi_median_price").cast("double")))
    found = profile.reconcile_layers(lay.silver, wrong, lay.ranking, lay.unit_price).collect()
    assert [(r.grain, r.grain_key, r.metric, r.gold_value) for r in found] == [
        ("monthly", month, "kpi_median_price", "12345678.5")]
    wrong = lay.monthly.withColumn("transaction_count", F.col("transaction_count") + (F.col("month_year") == month).cast("int"))
    assert profile.check_count_rollup(wrong, lay.ranking, lay.unit_price).where(~F.col("ok")).count() >= 1
    fewer = lay.monthly.where(F.col("month_year") != month)
    assert {r.month_year for r in profile.gold_month_orphans(fewer, lay.ranking, lay.unit_price).collect()} == {month}


def test_lookup_values_lose_spaces_before_a_final_line_break(spark):
    from transferlake.functions.text import trim_space_separators

    row = spark.createDataFrame([("abc \n",), (" abc\u00a0",)], "v string").select(trim_space_separators(F.col("v")).alias("v"))
    assert [r.v for r in row.collect()] == ["abc \n", "abc"]


def test_repeated_ids_compare_rows_without_moving_them(spark, capsys):
    early, later = dt.datetime(2026, 5, 1, 0, 0, 0, 1), dt.datetime(2026, 5, 1, 0, 0, 0, 2)
    rows = [("same", "1", None, early), ("same", "1", None, early), ("time", "1", "x", early), ("time", "1", "x", later),
            ("null", "1", None, early), ("null", "1", "", early), ("once", "1", "x", early)]
    silver = spark.createDataFrame(rows, "transaction_id string, sql_cadastro string, complemento string, ingested_at timestamp").withColumns(
        {"month_year": F.lit("2026-05"), "source_sheet": F.lit("MAI-2026")})
    found = profile.repeated_transaction_ids(silver)
    assert {r.transaction_id: (r.occurrences, r.identical) for r in found.collect()} == {"same": (2, True), "time": (2, False), "null": (2, False)}
    found.explain()
    assert "min(struct" not in capsys.readouterr().out


def test_silver_joins_rows_with_lookups_only(spark, capsys):
    cells = {**dict.fromkeys(config.KEPT_FIELDS), "valor_transacao": "500000", "data_transacao": "2026-01-15", "cep": "1310100"}
    raw = spark.createDataFrame([{**cells, "bairro": b, "source_sheet": "JAN-2026"} for b in ("JD PAULISTA", None)],
                                ", ".join(f"{c} string" for c in [*config.KEPT_FIELDS, "source_sheet"]))
    names = spark.createDataFrame([("01310100", "Bela Vista")], "cep string, bairro_from_cep string")
    codes = spark.createDataFrame([("10", "CASA", "RESIDENCIAL")], "code string, label string, category string")
    silver = conform.build_silver(raw.withColumn("ingested_at", F.current_timestamp()), names, codes, codes, "2026-05-10 00:00:00")
    assert sorted(r.bairro_normalized for r in silver.collect()) == ["BELA VISTA", "JARDIM PAULISTA"]
    capsys.readouterr()
    silver.explain("cost")
    assert capsys.readouterr().out.split("Physical Plan")[0].count("Join LeftOuter") == 3
