"""Whether a neighborhood's price change rests on a single sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlake.functions.numeric import relative_change_pct, to_cents
from transferlake.operators.gold import cents_to_price

CELL = ["bairro_normalized", "month_year"]


def medians_without_one_sale(silver: DataFrame) -> DataFrame:
    """Per neighborhood and month: the lowest and highest median price when any one sale is left out.

    A sale is all rows of one transaction id. ``rests`` tells that one sale has
    all of the month's rows. Leaving a sale out moves the middle ranks in one of
    three ways, which its size and the place of its price tell, so a few ranks
    are looked up per month instead of one median per sale.
    """
    sales = (silver.groupBy(*CELL, "transaction_id").agg(F.min(to_cents(F.col("valor_transacao"))).alias("value"), F.count("*").alias("size"))
             .groupBy(*CELL, "value", "size").agg((F.count("*") * F.col("size")).alias("rows")))
    whole = Window.partitionBy(*CELL)
    values = (sales.groupBy(*CELL, "value").agg(F.sum("rows").alias("rows"), F.collect_list("size").alias("sizes"))
              .withColumns({"n": F.sum("rows").over(whole), "upto": F.sum("rows").over(whole.orderBy("value"))}))
    left = F.col("n") - F.col("size")
    # The rows left out are the last ones of their price; later ranks move up by as many.
    at = lambda rank: rank + F.when(rank >= F.col("upto") - F.col("size"), F.col("size")).otherwise(0)
    ranks = (values.select(*CELL, "n", "upto", F.explode("sizes").alias("size"))
             .select(*CELL, (left == 0).alias("rests"), at(F.floor((left - 1) / 2)).alias("low"), at(F.floor(left / 2)).alias("high")).distinct())
    holds = lambda rank: (F.col("upto") - F.col("rows") <= rank) & (rank < F.col("upto"))
    found = (ranks.join(values.select(*CELL, "value", "rows", "upto"), CELL)
             .groupBy(*CELL, "rests", "low", "high")
             .agg(F.min(F.when(holds(F.col("low")), F.col("value"))).alias("a"), F.min(F.when(holds(F.col("high")), F.col("value"))).alias("b"))
             .withColumn("median", F.when(~F.col("rests"), cents_to_price((F.col("a") + F.col("b")) / 2))))
    return found.groupBy(*CELL).agg(F.min("median").alias("lowest"), F.max("median").alias("highest"), F.max("rests").alias("rests"))


def single_sale_influence(silver: DataFrame, ranking: DataFrame) -> DataFrame:
    """The range of each neighborhood's monthly price change when any one sale of its two months is left out.

    ``rests_on_one_sale`` marks changes that vanish or turn without some sale.
    """
    in_time = Window.partitionBy("bairro_normalized").orderBy("month_year")
    price = F.col("kpi_median_price")
    before = lambda c: F.lag(c).over(in_time)
    beside = ranking.join(medians_without_one_sale(silver), CELL).select(
        *CELL, F.col("kpi_mom_price_change_pct").alias("change_pct"),
        F.least(relative_change_pct(F.col("lowest"), before(price)), relative_change_pct(price, before("highest"))).alias("lowest_change_pct"),
        F.greatest(relative_change_pct(F.col("highest"), before(price)), relative_change_pct(price, before("lowest"))).alias("highest_change_pct"),
        (F.col("rests") | before("rests")).alias("rests"))
    turns = lambda c: F.coalesce(F.signum(c) != F.signum("change_pct"), F.lit(False))
    return beside.where("change_pct is not null").select(
        *CELL, "change_pct", "lowest_change_pct", "highest_change_pct",
        (F.col("rests") | turns("lowest_change_pct") | turns("highest_change_pct")).alias("rests_on_one_sale"))
