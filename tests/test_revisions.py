"""How corrections of redelivered sheets are computed when a few sheets hold all rows."""

from __future__ import annotations

import datetime as dt
import re

from transferlake import config
from transferlake.operators.revisions import sheet_corrections


def test_rows_are_not_gathered_by_sheet(spark, capsys):
    first, second = dt.datetime(2026, 2, 1), dt.datetime(2026, 3, 1)
    fields = ", ".join(f"{c} string" for c in config.KEPT_FIELDS)
    transfer = lambda number, amount: tuple({"sql_cadastro": number, "data_transacao": "2026-01-05", "valor_transacao": amount}.get(c) for c in config.KEPT_FIELDS)
    history = spark.createDataFrame(
        [(*transfer("1", "10.00"), "JAN-2026", first), (*transfer("2", "20.00"), "JAN-2026", first),
         (*transfer("1", "10.00"), "JAN-2026", second), (*transfer("2", "25.00"), "JAN-2026", second)],
        f"{fields}, source_sheet string, ingested_at timestamp")
    periods = spark.createDataFrame([("JAN-2026", first, second), ("JAN-2026", second, None)],
                                    "source_sheet string, ingested_at timestamp, replaced_at timestamp")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to measure beforehand
    try:
        found = sheet_corrections(history, periods)
        found.explain()
        rows = found.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert not re.search(r"SortMergeJoin \[source_sheet#\d+, ingested_at#\d+\], \[[^]]*\], Inner", capsys.readouterr().out)
    assert [(r.sql_cadastro, r.rows_before, r.rows_after, r.changed_fields) for r in rows] == [("2", 1, 1, ["valor_transacao"])]
