"""Appreciation measured on properties sold more than once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlake.functions.groups import linked_groups
from transferlake.operators.medians import statistics, value_counts

# Changes are ranked in millionths of a percentage point, so that one range of values stays small.
PARTS_PER_POINT = 1_000_000


def property_sales(silver: DataFrame) -> DataFrame:
    """One row per property and day of a full transfer; days with conflicting amounts are left out."""
    number = F.regexp_replace("sql_cadastro", "[^0-9]", "")
    return (silver.where((F.col("proporcao_transmitida_pct") == 100) & (number != ""))
            .groupBy(number.alias("property"), "data_transacao")
            .agg(F.min("valor_transacao").alias("amount"), F.max("valor_transacao").alias("_most"),
                 F.min("bairro_normalized").alias("bairro_normalized"))
            .where(F.col("amount") == F.col("_most")).drop("_most"))


def resale_pairs(silver: DataFrame) -> DataFrame:
    """Each sale of a property beside its latest earlier sale: (bairro_normalized, sold, amount, sold_before, amount_before)."""
    in_time = Window.partitionBy("property").orderBy("data_transacao")
    amount = F.col("amount").cast("double")
    return property_sales(silver).select(
        "bairro_normalized", F.col("data_transacao").alias("sold"), amount.alias("amount"),
        F.lag("data_transacao").over(in_time).alias("sold_before"), F.lag(amount).over(in_time).alias("amount_before"),
    ).where("sold_before is not null")


def resale_appreciation(silver: DataFrame) -> DataFrame:
    """Median change between consecutive sales of the same property, per neighborhood of the later sale.

    A changing mix of properties can't pass for a price change here, since
    each property is compared with itself. Repeated rows count once.
    """
    change = (F.col("amount") / F.col("amount_before") - 1) * 100 * PARTS_PER_POINT
    counts = value_counts(resale_pairs(silver), ["bairro_normalized"], {"change": change, "days": F.datediff("sold", "sold_before")})
    return statistics(counts, ["bairro_normalized"], ["change", "days"]).select(
        "bairro_normalized", F.col("days_rows").alias("resale_pairs"),
        (F.col("change") / PARTS_PER_POINT).alias("median_change_pct"), F.col("days").alias("median_days_between"))


def repeat_sales_index(silver: DataFrame, most_times: float = 10.0) -> DataFrame:
    """A city-wide monthly price index from properties sold more than once; 100 in a group's first month.

    The logarithms of the index fit the changes of all pairs of sales with the
    least sum of squares. Months that no chain of pairs links have an index of
    their own each, told apart by ``base_month``. Pairs within a month and pairs
    whose amounts differ more than ``most_times`` are left out.

    The pairs are summed per pair of months in Spark; only those sums, at most
    as many as there are pairs of calendar months, are solved on the driver.
    """
    month = lambda day: F.date_format(day, "yyyy-MM")
    low, high = F.least("amount", "amount_before"), F.greatest("amount", "amount_before")
    sums = (resale_pairs(silver).where(high <= most_times * low)
            .groupBy(month("sold_before").alias("earlier"), month("sold").alias("later"))
            .agg(F.count("*").alias("pairs"), F.sum(F.log(F.col("amount") / F.col("amount_before"))).alias("change"))
            .where("earlier <> later").collect())
    rows = []
    for months in linked_groups([(r["earlier"], r["later"]) for r in sums]):
        place = {m: k for k, m in enumerate(months)}
        slopes, change, pairs = np.zeros((len(months), len(months))), np.zeros(len(months)), np.zeros(len(months), dtype=int)
        for r in sums:
            if r["earlier"] in place:
                a, b = place[r["earlier"]], place[r["later"]]
                slopes[[a, b], [a, b]] += r["pairs"]
                slopes[[a, b], [b, a]] -= r["pairs"]
                change[b] += r["change"]
                change[a] -= r["change"]
                pairs[[a, b]] += r["pairs"]
        level = np.concatenate([[0.0], np.linalg.solve(slopes[1:, 1:], change[1:])])
        rows += [(m, months[0], int(pairs[k]), float(100 * np.exp(level[k]))) for m, k in place.items()]
    return silver.sparkSession.createDataFrame(rows, "month_year string, base_month string, resale_pairs long, price_index double")
