"""Mixing sources to target weights in equal-sized blocks of words."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transferlake.llm.columns import WORD, quoted
from transferlake.llm.storage import stored

def in_order(sources: DataFrame) -> DataFrame:
    """Add ``place``: each source's number from 0 in code point order, null last. No task sorts all of them."""
    order = F.col("source").asc_nulls_last()
    parts = stored(sources.repartitionByRange(order).withColumn("part", F.spark_partition_id()))
    sizes = parts.groupBy("part").agg(F.count("*").alias("rows"))  # one row per partition
    starts = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return parts.join(starts, "part").withColumn("place", within + F.col("start")).drop("part", "start")


def share_out(parties: DataFrame, total: float) -> DataFrame:
    """Add ``target``: ``total`` split by ``weight``, where what exceeds a party's ``most`` is shared again among the others.

    Every party gets its weight times one common rate, or its most. The rate
    rises until the parties at their most stay the same.
    """
    weight, most = F.col("weight"), F.col("most")
    rate, full = 0.0, -1
    while True:
        at_most = weight * rate > most
        found = parties.agg(F.count_if(at_most).alias("full"), F.sum(F.when(at_most, most).otherwise(0.0)).alias("given"),
                            F.sum(F.when(at_most, 0.0).otherwise(weight)).alias("open")).first()
        if found["full"] == full or not found["open"]:
            return parties.withColumn("target", F.least(weight * rate, most))
        rate, full = max(0.0, total - found["given"]) / found["open"], found["full"]


def highest_quotients(votes: Sequence[float], seats: int, most: Sequence[int]) -> np.ndarray:
    """Seats by Sainte-Laguë: each goes to the highest votes / (2 * seats held + 1) of a party below its most."""
    votes, most = np.asarray(votes, dtype=float), np.asarray(most, dtype=np.int64)
    # Rounding votes by a divisor that gives too few seats equals an early state of the same count.
    room = seats - len(votes) / 2
    held = np.floor(votes * max(0.0, room) / max(votes.sum(), 1e-300) + 0.5).astype(np.int64) if room > 0 else 0 * most
    held = np.minimum(held, most)
    for _ in range(seats - int(held.sum())):
        quotient = np.where(held < most, votes / (2 * held + 1), -1.0)
        best = int(np.argmax(quotient))
        if quotient[best] < 0:
            break
        held[best] += 1
    return held


def _quotas(groups: pd.DataFrame) -> pd.DataFrame:
    groups = groups.sort_values("source", na_position="last", kind="stable")
    wanted = groups["rate"] * groups["blocks"]
    groups["quota"] = highest_quotients(wanted, int(round(wanted.sum())), 2 * groups["blocks"])
    return groups[["shard", "source", "blocks", "total", "quota"]]


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | Sequence[float], share: float = 1.5,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", block_words: int = 16,
                shard_docs: int = 20_000, seed: int = 7) -> DataFrame:
    """Decide how many words of each document go into a mix of ``share`` times all words.

    ``weights`` maps sources to weights, or lists weights that repeat over the
    sources in code point order, null last. No source is used more than twice;
    what it can't give goes to the others by weight.

    Documents are dealt to shards by id hash. In a shard, each source's
    documents stand in seeded order and are cut into blocks of about
    ``block_words`` words; Sainte-Laguë gives each source its number of
    blocks, which are taken from a seeded start onwards, so that nearly all
    documents are taken whole.

    Returns one row per input row: id, source, ``size`` (words), ``source_size``,
    ``target`` (of the source), ``taken`` (words, repeats counted), ``passes``
    (whole uses) and ``pieces`` (word spans used once more). Null and empty
    texts have size 0 and nothing is taken. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count(F.col(quoted(text_col)), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(source_col)).alias("source"),
                               size.alias("size")))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    if isinstance(weights, Mapping):
        given = spark.createDataFrame([(k, float(w)) for k, w in weights.items()], "name string, weight double")
        weighed = sources.join(given, F.col("source").eqNullSafe(F.col("name")), "left").fillna(0.0, ["weight"])
    else:
        turns = F.array(*[F.lit(float(w)) for w in weights])
        weighed = in_order(sources).withColumn("weight", F.get(turns, (F.col("place") % len(weights)).cast("int")))
    weighed = stored(weighed.select("source", "source_size", "docs", "weight", (2.0 * F.col("source_size")).alias("most")))
    whole = weighed.agg(F.sum("source_size").alias("size"), F.sum("docs").alias("docs")).first()
    plan = stored(share_out(weighed, share * (whole["size"] or 0)).select("source", "source_size", "target"))
    shards = max(1, -(-(whole["docs"] or 0) // shard_docs))

    dealt = (sizes.withColumn("order", F.xxhash64(F.lit(seed), "id"))
             .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(shards)).cast("int")))
    groups = (dealt.groupBy("shard", "source").agg(F.sum("size").alias("total")).alias("d")
              .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))).where("total > 0")
              .select("shard", "d.source", "total", (F.col("target") / F.col("source_size")).alias("rate"),
                      F.greatest(F.lit(1), F.round(F.col("total") / block_words)).cast("long").alias("blocks")))
    quotas = groups.groupBy("shard").applyInPandas(
        _quotas, "shard int, source string, blocks long, total long, quota long")

    line = Window.partitionBy("shard", "source").orderBy("order", "id", "size")
    placed = dealt.withColumn("end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    found = (placed.alias("d")
             .join(quotas.alias("q"), (F.col("d.shard") == F.col("q.shard"))
                   & F.col("d.source").eqNullSafe(F.col("q.source")), "left")
             .join(plan.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")), "left"))

    first = F.pmod(F.xxhash64(F.lit(seed + 2), "d.shard", "d.source"), F.col("blocks"))
    edge = lambda block: F.floor(block * F.col("total") / F.col("blocks"))
    begin, extra = F.col("end") - F.col("size"), F.col("quota") % F.col("blocks")
    found = found.select("id", "d.source", "size", "source_size", "target", "total", begin.alias("begin"),
                         F.coalesce(F.floor(F.col("quota") / F.col("blocks")), F.lit(0)).cast("int").alias("passes"),
                         edge(first).alias("x"), edge(first + extra).alias("y"))
    piece = lambda turn: F.struct(
        F.greatest(F.col("x") - F.col("begin") - turn, F.lit(0)).cast("long").alias("start"),
        F.least(F.col("y") - F.col("begin") - turn, F.col("size")).cast("long").alias("end"))
    pieces = F.filter(F.array(piece(F.lit(0)), piece(F.col("total"))), lambda p: p["end"] > p["start"])
    found = found.withColumn("pieces", F.when(F.col("total").isNull(), F.filter(F.array(piece(F.lit(0))), lambda p: F.lit(False)))
                             .otherwise(pieces))
    once_more = F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["end"] - p["start"])
    return found.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                        (F.col("passes") * F.col("size") + once_more).alias("taken"), "passes", "pieces")


def weighted_document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of 1.5 times all documents' words in which the sources weigh 3, 1, 2, 3, 1, 2 and so on."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs, weights=(3, 1, 2)).select("doc_id", "size", "source_size", "target", "taken")
