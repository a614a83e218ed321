"""Appreciation at a constant mix of property types."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transferlake.functions.groups import linked_groups
from transferlake.functions.numeric import to_cents
from transferlake.operators.medians import exact_medians
from transferlake.session import checkpoint_root

TYPE = ["uso_codigo", "padrao_codigo"]
CELL = ["bairro_normalized", "month_year"]


def _usual_prices(silver: DataFrame, most_times: int) -> DataFrame:
    """Priced rows within ``most_times`` of the median unit price of their type."""
    priced = silver.where("price_per_m2 > 0").select(*CELL, *TYPE, "price_per_m2", to_cents(F.col("price_per_m2")).alias("cents"))
    medians = exact_medians(priced, TYPE, {"median": "cents"}).withColumnsRenamed({c: f"_{c}" for c in TYPE})
    return (priced.join(medians, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TYPE])
            .where((F.col("cents") <= most_times * F.col("median")) & (most_times * F.col("cents") >= F.col("median"))))


def type_levels(cells: DataFrame) -> list[tuple]:
    """(use, standard, level, group) per property type: least-squares levels of log unit prices beside those of the cells.

    The cells' own levels are eliminated in Spark, which leaves one equation
    per property type. Those are few, since types come from two code tables,
    and are solved on the driver. Large tables link nearly every two types, so
    the links arrive as number columns, each pair of types once. Levels are
    comparable within a group of types that chains of shared cells link.
    """
    share = lambda column: F.sum(F.col(column)).over(Window.partitionBy(*CELL))
    within = cells.withColumns({"n_cell": share("n"), "y_cell": share("y")})
    name = lambda t: tuple((x is not None, x or "") for x in t)
    types = sorted(within.groupBy(*TYPE).agg(F.sum(F.col("y") - F.col("n") * F.col("y_cell") / F.col("n_cell")), F.sum("n")).collect(),
                   key=lambda r: name(r[:2]))
    places = cells.sparkSession.createDataFrame([(r[0], r[1], k) for k, r in enumerate(types)], "u string, p string, type int")
    first, second, weight = _links(within.join(F.broadcast(places), F.col("uso_codigo").eqNullSafe(F.col("u")) & F.col("padrao_codigo").eqNullSafe(F.col("p"))))
    slopes = np.diag([float(r[3]) for r in types])
    slopes[first, second] -= weight
    apart = first != second
    slopes[second[apart], first[apart]] -= weight[apart]
    change = np.array([float(r[2]) for r in types])
    found = []
    for group, members in enumerate(linked_groups(zip(first.tolist(), second.tolist()))):
        level = np.zeros(len(members))
        if len(members) > 1:
            level[1:] = np.linalg.solve(slopes[np.ix_(members[1:], members[1:])], change[members[1:]])
        found += [(types[k][0], types[k][1], float(x), group) for k, x in zip(members, level)]
    return found


def _links(within: DataFrame) -> list[np.ndarray]:
    """How strongly cells link each two types: the places of both, the first not above the second, and the weight."""
    own = within.groupBy(*CELL, "n_cell").agg(F.sort_array(F.collect_list(F.struct("type", "n"))).alias("own"))
    links = (own.select("n_cell", "own", F.posexplode("own").alias("at", "a"))
             .select("n_cell", "a", F.explode(F.slice("own", F.col("at") + 1, F.size("own"))).alias("b"))
             .groupBy(F.col("a.type").alias("first"), F.col("b.type").alias("second"))
             .agg(F.sum(F.col("a.n") * F.col("b.n") / F.col("n_cell")).alias("weight")).toArrow())
    return [links.column(c).to_numpy() for c in ("first", "second", "weight")]


def mix_adjusted_appreciation(silver: DataFrame, most_times: int = 10) -> DataFrame:
    """Each neighborhood's monthly price ratio as if the same types of property were sold every month.

    A type is a use code with a construction-standard code. Unit prices beyond
    ``most_times`` their type's median are left out. ``raw_price_ratio`` compares
    the plain geometric means; both ratios look back to the neighborhood's
    previous month.
    """
    checkpoint_root(silver.sparkSession)
    cells = (_usual_prices(silver, most_times).groupBy(*CELL, *TYPE)
             .agg(F.count("*").alias("n"), F.sum(F.log("price_per_m2")).alias("y")).checkpoint())
    levels = (silver.sparkSession.createDataFrame(type_levels(cells), "u string, p string, level double, linked int"))
    summed = (cells.join(levels, F.col("uso_codigo").eqNullSafe(F.col("u")) & F.col("padrao_codigo").eqNullSafe(F.col("p")))
              .groupBy(*CELL).agg(F.sum("n").alias("transaction_count"), (F.sum("y") / F.sum("n")).alias("raw"),
                                  (F.sum(F.col("y") - F.col("n") * F.col("level")) / F.sum("n")).alias("adjusted"), F.min("linked").alias("linked")))
    in_time = Window.partitionBy("bairro_normalized").orderBy("month_year")
    ratio = lambda c: F.exp(F.col(c) - F.lag(c).over(in_time))
    return summed.select(*CELL, "transaction_count",
                         F.when(F.col("linked") == F.lag("linked").over(in_time), ratio("adjusted")).alias("adjusted_price_ratio"),
                         ratio("raw").alias("raw_price_ratio"))
