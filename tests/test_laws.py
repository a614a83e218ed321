"""Laws for the jobs whose result is not fixed exactly: approximations, dedupe, name folding."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from transferlake import config
from transferlake.functions.text import full_canonical_name
from transferlake.operators import profile
from transferlake.plans import reports
from transferlake.plans.layers import Layers

from .compare import duck


def test_approx_medians_within_rank_error(spark, small_dir):
    lay = Layers.from_dir(spark, small_dir)
    approx = profile.approx_neighborhood_medians(lay.silver)
    values = lay.silver.select("bairro_normalized", "month_year", F.col("valor_transacao").cast("double").alias("v"))
    joined = values.join(approx, ["bairro_normalized", "month_year"])
    per_group = joined.groupBy("bairro_normalized", "month_year").agg(
        F.count("*").alias("m"), F.count_if(F.col("v") <= F.col("approx_median_price")).alias("le"),
        F.count_if(F.col("v") >= F.col("approx_median_price")).alias("ge"),
        F.first("transaction_count").alias("n"))
    for r in per_group.collect():
        need = math.floor((0.5 - config.APPROX_MEDIAN_RANK_ERROR) * r.m)
        assert r.n == r.m and r.le >= need and r.ge >= need


def test_approx_distinct_within_five_percent(spark, small_dir):
    lay = Layers.from_dir(spark, small_dir)
    approx = profile.approx_distinct_properties(lay.silver)
    exact = lay.silver.groupBy("month_year").agg(F.count_distinct("sql_cadastro").alias("exact"))
    for r in approx.join(exact, "month_year").collect():
        assert abs(r.approx_distinct_properties - r.exact) <= 0.05 * r.exact


def test_dedupe_keeps_one_real_row_per_id(spark, small_dir):
    lay = Layers.from_dir(spark, small_dir)
    deduped = profile.dedupe_silver_transactions(lay.silver)
    assert deduped.count() == lay.silver.select("transaction_id").distinct().count()
    assert deduped.exceptAll(lay.silver).count() == 0
    again = profile.dedupe_silver_transactions(lay.silver.repartition(3))
    assert deduped.exceptAll(again).count() == 0


def test_deduplicated_summary_counts_and_totals(spark, small_dir):
    got = {r.month_year: r for r in reports.monthly_summary_deduplicated(spark, small_dir).collect()}
    con = duck(small_dir)
    from transferlake.plans import report_sql

    sql = report_sql._query("""
, one AS (SELECT transaction_id, any_value(month_year) AS month_year, any_value(valor_transacao) AS v
          FROM silver GROUP BY transaction_id)
SELECT month_year, count(*) AS n, sum(v) AS total,
       (SELECT count(*) FROM silver s WHERE s.month_year = one.month_year) - count(*) AS removed
FROM one GROUP BY month_year""")
    want = {r[0]: r for r in con.sql(sql).fetchall()}
    assert set(got) == set(want)
    for m, (_, n, total, removed) in want.items():
        assert got[m].transaction_count == n and got[m].total_value_brl == total and got[m].removed_rows == removed


def test_name_split_candidates_fold_together(spark, small_dir):
    cands = reports.name_split_candidates(spark, small_dir)
    exploded = cands.select("full_name", F.explode("variants").alias("v"))
    assert exploded.where(full_canonical_name(F.col("v")) != F.col("full_name")).count() == 0
    assert cands.where(F.size("variants") < 2).count() == 0


def test_full_fold_ranking_names_are_stable(spark, small_dir):
    ranking = reports.neighborhood_ranking_full_fold(spark, small_dir)
    names = ranking.select("bairro_normalized").distinct()
    refolded = names.select(full_canonical_name(F.col("bairro_normalized")).alias("f"))
    assert refolded.distinct().count() == names.count()
    w = Window.partitionBy("bairro_normalized", "month_year")
    assert ranking.select(F.count("*").over(w).alias("c")).where("c > 1").count() == 0
