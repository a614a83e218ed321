"""What later drops changed: revised figures, and corrected transfers of redelivered sheets.

Every row carries the period in which it stood in the raw table, from its own
drop to the next one that delivers its sheet. All states of the table are then
compared in one plan, without replaying the drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transferlake import config
from transferlake.functions.numeric import parse_decimal, to_cents
from transferlake.operators.gold import cents_to_price
from transferlake.operators.medians import statistics, value_counts

CELL = ["bairro_normalized", "month_year"]
FIGURES = {"count": "transaction_count", "median_price": "kpi_median_price", "median_price_per_m2": "kpi_median_price_per_m2"}



def _differs(before: Column, after: Column) -> Column:
    far = F.abs(before.cast("double") - after.cast("double")) > 1e-9 * F.greatest(F.abs(before.cast("double")), F.abs(after.cast("double")))
    return (before.isNull() != after.isNull()) | F.coalesce(far, F.lit(False))


def figure_revisions(silver_history: DataFrame, periods: DataFrame) -> DataFrame:
    """Neighborhood months whose count or medians a drop changed after they were first published.

    ``silver_history`` has the Silver rows of every delivery, ``periods`` when
    each delivery stood. A month of a neighborhood changes only at drops that
    bring or replace some of its rows, so only those states are computed.
    """
    rows = silver_history.join(F.broadcast(periods), ["source_sheet", "ingested_at"])
    counts = value_counts(rows, [*CELL, "ingested_at", "replaced_at"],
                          {"price": to_cents(F.col("valor_transacao")), "unit_price": to_cents(F.col("price_per_m2"))})
    changes = (counts.groupBy(*CELL).agg(F.collect_set("ingested_at").alias("_in"), F.collect_set("replaced_at").alias("_out"))
               .select(*[F.col(c).alias(f"_{c}") for c in CELL], F.array_union("_in", "_out").alias("drops")))
    stands = lambda at: (at >= F.col("ingested_at")) & (F.col("replaced_at").isNull() | (at < F.col("replaced_at")))
    states = (counts.join(changes, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CELL])
              .select(*CELL, "measure", "value", "rows", F.explode(F.filter("drops", stands)).alias("dropped_at"))
              .groupBy(*CELL, "dropped_at", "measure", "value").agg(F.sum("rows").alias("rows"))
              .withColumn("total", F.lit(None).cast("decimal(38,0)")))
    figures = statistics(states, [*CELL, "dropped_at"], ["price", "unit_price"]).select(
        *CELL, "dropped_at", F.col("price_rows").alias("transaction_count"), cents_to_price(F.col("price")).alias("kpi_median_price"),
        (F.col("unit_price") / 100.0).alias("kpi_median_price_per_m2"))
    moments = changes.select(*[F.col(f"_{c}").alias(c) for c in CELL], F.explode("drops").alias("dropped_at"))
    in_time = Window.partitionBy(*CELL).orderBy("dropped_at")
    every = (moments.alias("m").join(figures.alias("f"), _on("m", "f", [*CELL, "dropped_at"]), "left")
             .select(*[F.col(f"m.{c}") for c in (*CELL, "dropped_at")], F.coalesce("transaction_count", F.lit(0).cast("long")).alias("count_after"),
                     F.col("kpi_median_price").alias("median_price_after"), F.col("kpi_median_price_per_m2").alias("median_price_per_m2_after")))
    beside = every.withColumns({f"{c}_before": F.lag(f"{c}_after").over(in_time) for c in FIGURES})
    changed = _differs(F.col("count_before"), F.col("count_after"))
    for c in list(FIGURES)[1:]:
        changed = changed | _differs(F.col(f"{c}_before"), F.col(f"{c}_after"))
    return beside.where((F.col("count_before") > 0) & changed).select(
        "dropped_at", *CELL, *[f"{c}_{side}" for c in FIGURES for side in ("before", "after")])


def _on(left: str, right: str, keys: list[str]) -> list[Column]:
    return [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys]


TRANSFER = ["dropped_at", "source_sheet", "sql_cadastro", "data_transacao"]


def sheet_corrections(history: DataFrame, periods: DataFrame) -> DataFrame:
    """What each redelivered sheet corrected, transfer by transfer.

    ``history`` has the raw rows of every delivery. A transfer is the rows of one
    property and date in a sheet. Fields that one version of a sheet lacks
    altogether are not compared. Only transfers whose rows differ are returned,
    with their rows and declared amounts on both sides and the changed fields.
    """
    fields = config.KEPT_FIELDS
    filled = (history.groupBy("source_sheet", "ingested_at")
              .agg(F.filter(F.array(*[F.when(F.count(c) > 0, F.lit(c)) for c in fields]), lambda x: x.isNotNull()).alias("filled")))
    in_time = Window.partitionBy("source_sheet").orderBy("ingested_at")
    versions = (periods.join(filled, ["source_sheet", "ingested_at"], "left")
                .withColumns({"fields_before": F.lag("filled").over(in_time), "fields_after": F.lead("filled").over(in_time),
                              "follows": F.lag("filled").over(in_time).isNotNull()}))
    none = F.array().cast("array<string>")
    own = F.coalesce("filled", none)
    # A row stands after its own drop and before the next one of its sheet.
    sides = F.filter(F.array(
        F.struct(F.col("ingested_at").alias("dropped_at"), F.lit(1).alias("after"), F.array_intersect(own, F.coalesce("fields_before", none)).alias("compared"), F.col("follows").alias("counts")),
        F.struct(F.col("replaced_at").alias("dropped_at"), F.lit(0).alias("after"), F.array_intersect(own, F.coalesce("fields_after", none)).alias("compared"), F.col("replaced_at").isNotNull().alias("counts"))),
        lambda x: x["counts"])
    # A sheet's rows may be a large share of all, so the few versions go to the rows and not the rows to their sheet.
    placed = (history.join(F.broadcast(versions), ["source_sheet", "ingested_at"])
              .select(*fields, "source_sheet", F.inline(sides)).drop("counts"))
    shown = [F.when(F.array_contains("compared", c), F.col(c)) for c in fields]
    amount = parse_decimal(F.col("valor_transacao"), 18, 2).cast("decimal(38,2)")
    side = lambda flag, value: F.sum(F.when(F.col("after") == flag, value))
    differing = (placed.groupBy(*TRANSFER, F.sha2(F.to_json(F.struct(*[x.alias(c) for x, c in zip(shown, fields)])), 256).alias("content"))
                 .agg(side(0, F.lit(1)).alias("old"), side(1, F.lit(1)).alias("new"), side(0, amount).alias("amount_old"), side(1, amount).alias("amount_new"))
                 .groupBy(*TRANSFER).agg(
                     F.coalesce(F.sum("old"), F.lit(0)).alias("rows_before"), F.coalesce(F.sum("new"), F.lit(0)).alias("rows_after"),
                     F.sum("amount_old").cast("decimal(38,2)").alias("amount_before"), F.sum("amount_new").cast("decimal(38,2)").alias("amount_after"),
                     F.max(~F.col("old").eqNullSafe(F.col("new"))).alias("differs")).where("differs"))
    values = F.filter(F.array(*[F.when(F.array_contains("compared", c), F.struct(F.lit(c).alias("field"), F.col(c).alias("value"))) for c in fields]),
                      lambda x: x.isNotNull())
    both = differing.where("rows_before > 0 and rows_after > 0").select(*TRANSFER)
    changed = (placed.alias("p").join(both.alias("b"), _on("p", "b", TRANSFER), "left_semi").select(*TRANSFER, "after", F.inline(values))
               .groupBy(*TRANSFER, "field", "value").agg(F.min("after").alias("least"), F.max("after").alias("most")).where("least = most")
               .groupBy(*TRANSFER).agg(F.sort_array(F.collect_set("field")).alias("changed_fields")))
    return (differing.alias("d").join(changed.alias("c"), _on("d", "c", TRANSFER), "left")
            .select(*[F.col(f"d.{k}") for k in TRANSFER], "rows_before", "rows_after", "amount_before", "amount_after",
                    F.coalesce("changed_fields", none).alias("changed_fields")))
