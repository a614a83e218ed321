"""Appreciation at a constant mix: levels of property types, and what their computation holds in memory."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from transferlake.operators.mix import mix_adjusted_appreciation, type_levels


def test_many_linked_types_need_little_memory(spark):
    cells = spark.range(500).select(
        F.lit("A").alias("bairro_normalized"), F.lit("2026-01").alias("month_year"), F.col("id").cast("string").alias("uso_codigo"),
        F.lit(None).cast("string").alias("padrao_codigo"), F.lit(1).cast("long").alias("n"), F.col("id").cast("double").alias("y"))
    tracemalloc.start()
    try:
        levels = type_levels(cells)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    level = {int(use): value for use, _, value, _ in levels}
    assert len({group for *_, group in levels}) == 1
    assert all(abs(level[k] - level[0] - k) < 1e-6 for k in range(500))
    assert peak < 40_000_000


def test_ratios_equal_a_plain_least_squares_fit(spark):
    rows = [("A", "2026-01", "1", "x", 100.0), ("A", "2026-01", "2", None, 210.0), ("A", "2026-02", "2", None, 260.0),
            ("A", "2026-02", "1", "x", 105.0), ("A", "2026-02", "1", "x", 118.0), ("B", "2026-01", "2", None, 190.0),
            ("B", "2026-02", "1", "x", 130.0), ("B", "2026-03", None, "z", 900.0)]
    silver = spark.createDataFrame(rows, "bairro_normalized string, month_year string, uso_codigo string, padrao_codigo string, price_per_m2 double")
    cells, types = sorted({r[:2] for r in rows}), list({r[2:4] for r in rows})
    fit = np.zeros((len(rows), len(cells) + len(types)))
    for k, r in enumerate(rows):
        fit[k, cells.index(r[:2])] = fit[k, len(cells) + types.index(r[2:4])] = 1
    level = np.linalg.lstsq(fit, np.log([r[4] for r in rows]), rcond=None)[0]
    got = {(r.bairro_normalized, r.month_year): r.adjusted_price_ratio for r in mix_adjusted_appreciation(silver).collect()}
    assert set(got) == set(cells)
    for hood in "AB":
        want = math.exp(level[cells.index((hood, "2026-02"))] - level[cells.index((hood, "2026-01"))])
        assert abs(got[hood, "2026-02"] - want) < 1e-9
    assert got["A", "2026-01"] is None and got["B", "2026-03"] is None
