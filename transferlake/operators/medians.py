"""Exact counts, sums and medians per group, all from one table of value counts.

``value_counts`` reads the rows once and counts them per (group, value). Every
coarser grouping follows from that table without going back to the rows
(``roll_up``). Values fall into ranges of fixed width; the ranges' counts tell
which range holds the middle ranks, and only that range's values are ranked. A
range of whole numbers can't hold more than ``RANGE_WIDTH`` distinct values,
however many rows a group has, so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_WIDTH = 100_000
ALL_GROUPS = "grouping"  # tells an absent key from a null one after roll_up


def value_counts(df: DataFrame, keys: list[str], values: dict[str, str | Column], sums: tuple[str, ...] = ()) -> DataFrame:
    """(keys, measure, value, rows, total): how often each measure has each value in a group.

    ``values`` maps measure names to numbers, usually whole cents; NULLs are not
    counted. For measures in ``sums``, ``total`` is the exact sum in hundredths.
    """
    column = lambda v: F.col(v) if isinstance(v, str) else v
    measures = [F.struct(F.lit(name).alias("measure"), column(v).cast("double").alias("value")) for name, v in values.items()]
    total = F.sum(F.when(F.col("measure").isin(*sums), F.col("value").cast("decimal(28,0)"))) if sums else F.lit(None).cast("decimal(38,0)")
    return (df.select(*keys, F.inline(F.array(*measures))).where(F.col("value").isNotNull())
            .groupBy(*keys, "measure", "value").agg(F.count("*").alias("rows"), total.alias("total")))


def roll_up(counts: DataFrame, keys: list[str], fixed: list[str]) -> DataFrame:
    """The value counts of every subset of ``keys``; ``fixed`` keys belong to all subsets.

    Keys outside a row's subset are NULL, and ``grouping`` has one bit for each of them.
    """
    subsets = [[k for i, k in enumerate(keys) if not absent >> (len(keys) - 1 - i) & 1] for absent in range(1 << len(keys))]
    every = F.array(*[F.struct(F.lit(absent).alias(ALL_GROUPS), *[(F.col(k) if k in subset else F.lit(None).cast("string")).alias(f"_{k}") for k in keys])
                      for absent, subset in enumerate(subsets)])
    spread = counts.select(*fixed, "measure", "value", "rows", "total", F.inline(every)).withColumnsRenamed({f"_{k}": k for k in keys})
    return (spread.groupBy(*keys, *fixed, ALL_GROUPS, "measure", "value")
            .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")))


def statistics(counts: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """One row per group: for each measure its median, and ``<measure>_rows`` and ``<measure>_total``.

    The median is the mean of the two middle values. A measure without values
    in a group has a NULL median. NULL keys form groups of their own.
    """
    group = [*keys, "measure"]
    counts = counts.withColumn("range", F.floor(F.col("value") / RANGE_WIDTH))
    whole = Window.partitionBy(*group)
    ranges = (counts.groupBy(*group, "range").agg(F.sum("rows").alias("in_range"), F.sum("total").alias("total"))
              .withColumns({"n": F.sum("in_range").over(whole), "sum": F.sum("total").over(whole),
                            "before": F.sum("in_range").over(whole.orderBy("range")) - F.col("in_range")}))
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    holds = lambda rank: (F.col("before") <= rank) & (rank < F.col("before") + F.col("in_range"))
    middle = ranges.where(holds(low) | holds(high)).select(
        *[F.col(c).alias(f"_{c}") for c in (*group, "range")], "n", "sum", "before", low.alias("low"), high.alias("high"))
    # Null-safe keys keep both uses of the counts alike, so that Spark shuffles them once.
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*group, "range")]
    found = []
    for m in measures:
        own = lambda c, m=m: F.when(F.col("measure") == m, c)
        found += [F.sort_array(F.collect_list(own(F.struct("value", "rows")))).alias(f"_values_{m}"),
                  F.min(own(F.col("before"))).alias(f"_before_{m}"), F.max(own(F.col("low"))).alias(f"_low_{m}"),
                  F.max(own(F.col("high"))).alias(f"_high_{m}"), F.max(own(F.col("n"))).alias(f"{m}_rows"),
                  F.max(own(F.col("sum"))).alias(f"{m}_total")]
    return (counts.join(middle, same).groupBy(*keys).agg(*found)
            .select(*keys, *[c for m in measures for c in (_middle_value(m).alias(m), f"{m}_rows", f"{m}_total")]))


def _middle_value(measure: str) -> Column:
    """The mean of the values at the two middle ranks, from the sorted values around them."""
    start = F.struct(F.col(f"_before_{measure}").alias("seen"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"))
    def step(s: Column, x: Column) -> Column:
        seen = s["seen"] + x["rows"]
        at = lambda rank, known: F.coalesce(known, F.when(seen > F.col(f"_{rank}_{measure}"), x["value"]))
        return F.struct(seen.alias("seen"), at("low", s["low"]).alias("low"), at("high", s["high"]).alias("high"))
    return F.aggregate(f"_values_{measure}", start, step, lambda s: (s["low"] + s["high"]) / 2)


def exact_medians(df: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
    """The median of each value per group, for groups that have a value."""
    return statistics(value_counts(df, keys, values), keys, list(values)).select(*keys, *values)
