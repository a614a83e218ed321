"""Groups of near-duplicate documents by an exact Jaccard join on word n-grams.

Each document's n-grams are ordered rare first. Two sets as similar as asked
share an n-gram within a short prefix of that order, so only prefixes are
joined. Length, position and suffix bounds drop pairs that can't reach the
similarity; the others are compared exactly. Large groups of near copies don't
become all their pairs: every document is first compared with one central
member, and only documents that are still apart are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.llm.hashing import LOWER, U64, mix, text_pieces, window_hashes, word_hashes
from transferlake.llm.storage import stored
from transferlake.session import ship_library

FREQUENCY_BITS = 18
SUFFIX_PARTS = 64


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text; a shorter text is one n-gram."""
    for _, data, offsets in text_pieces(column):
        words, _, _, firsts = word_hashes(LOWER[data], offsets)
        shingles = window_hashes(words, size) if len(words) >= size else words[:0]
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= size:
                yield np.unique(shingles[a:b - size + 1])
            elif b > a:
                whole = words[a:a + 1] + U64(b - a)
                for k in range(a + 1, b):
                    whole = mix(whole * U64(31) + words[k:k + 1])
                yield whole
            else:
                yield words[:0]


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> U64(64 - FREQUENCY_BITS)).astype(np.int64)


def _frequency_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), size):
                np.add.at(counts, _bucket(shingles), 1)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": used.astype(np.int32), "n": counts[used]})

    return run


def _profile_rows(size: int, percent: int, frequency: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, one, two, prefixes, suffixes = [], [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                n = len(shingles)
                sizes.append(n)
                one.append(mix(shingles).sum(dtype=U64) if n else U64(0))
                two.append(mix(shingles * U64(3) + U64(1)).sum(dtype=U64) if n else U64(0))
                length = n + (-percent * n) // 100 + 1 if n else 0
                prefixes.append(shingles[np.lexsort((shingles, frequency[_bucket(shingles)]))[:length]].view(np.int64))
                suffixes.append(np.bincount((shingles & U64(SUFFIX_PARTS - 1)).astype(np.int64),
                                            minlength=SUFFIX_PARTS).astype(np.int32))
            yield pa.record_batch({
                "id": batch.column("id"), "n": pa.array(sizes, pa.int64()),
                "one": np.array(one, dtype=U64).view(np.int64), "two": np.array(two, dtype=U64).view(np.int64),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())), "parts": pa.array(suffixes, pa.list_(pa.int32()))})

    return run


def _set_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), size)]
            yield pa.record_batch({"id": batch.column("id"), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return run


def components(links: DataFrame) -> DataFrame:
    """(id, root): the smallest id that each end of the links (a, b) can reach.

    Every pass points each id at its smallest neighbour's own smallest neighbour
    and carries the links over, until none joins two different ids.
    """
    passes = []
    links = stored(links.select("a", "b").where("a <> b").distinct())
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"),
                                                                        F.least("a", "b").alias("to")))
        far = least.select(F.col("id").alias("to"), F.col("to").alias("far"))
        moved = stored(least.join(far, "to").select("id", F.col("far").alias("root")))
        passes.append(moved)
        ends = [moved.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
        links = stored(links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                       .where("a <> b").distinct())
    if not passes:
        return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
    found = passes[0]
    for later in passes[1:]:
        found = (found.join(later.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left")
                 .select("id", F.coalesce("next", "root").alias("root")))
    return stored(found)


def _reachable(percent: int, n: Column, m: Column, at: Column, other: Column) -> Column:
    """Whether sets of n and m n-grams whose first common one stands at these places can be similar enough."""
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * F.least(n - at, m - other) >= percent * (n + m)))


def _token_pairs(smaller: DataFrame, larger: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that share a prefix n-gram, the smaller set from the first table.

    A set can reach one of its own size or more only through n-grams early in
    its prefix, so only those are joined. An n-gram common to many sets mostly
    stands late in all of them and then joins nothing.
    """
    early = (100 + percent) * (F.col("n") - F.col("at")) >= 2 * percent * F.col("n")
    a = smaller.where(early).select("token", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "at", "group")])
    b = larger.select("token", *[F.col(c).alias(f"{c}_b") for c in ("id", "n", "at", "group")])
    return (a.join(b, "token")
            .where((F.col("n_a") <= F.col("n_b")) & (F.col("group_a") != F.col("group_b"))
                   & _reachable(percent, F.col("n_a"), F.col("n_b"), F.col("at_a"), F.col("at_b")))
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")))


class Comparison:
    """Exact comparison of candidate pairs; n-gram sets are built only for documents in some pair."""

    def __init__(self, texts: DataFrame, profiles: DataFrame, size: int, percent: int):
        self.texts, self.size, self.percent = texts, size, percent
        self.parts = profiles.select("id", "n", "parts")
        self.sets: DataFrame | None = None

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are similar enough."""
        a, b = (self.parts.select(F.col("id").alias(c), F.col("n").alias(f"n_{c}"), F.col("parts").alias(f"parts_{c}"))
                for c in "ab")
        most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0).cast("long"), lambda s, x: s + x)
        pairs = stored(pairs.join(a, "a").join(b, "b")
                       .where((100 + self.percent) * most >= self.percent * (F.col("n_a") + F.col("n_b"))).select("a", "b"))
        wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        if self.sets is not None:
            wanted = wanted.join(self.sets, "id", "left_anti")
        more = stored(self.texts.join(stored(wanted), "id", "left_semi")
                      .mapInArrow(_set_rows(self.size), "id long, shingles array<long>"))
        self.sets = more if self.sets is None else self.sets.union(more)
        a, b = (self.sets.select(F.col("id").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
        common = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - common
        return stored(pairs.join(a, "a").join(b, "b").where(100 * common >= self.percent * union).select("a", "b"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 4,
                          percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams overlap by ``percent`` percent of their union.

    Case of A to Z is ignored. A text shorter than ``size`` words counts as one
    n-gram; null and empty texts have none and are linked with nothing.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``,
    the smallest id that can be reached over such links. Ids are whole numbers;
    a row without an id gets a null component, and rows that repeat an id with
    the same text count as one document. Other columns of ``docs`` are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text"))
    frequency = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
    for r in (texts.mapInArrow(_frequency_rows(size), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
              .limit(1 << FREQUENCY_BITS).collect()):
        frequency[r["bucket"]] = r["n"]
    profiles = stored(texts.mapInArrow(_profile_rows(size, percent, frequency),
                                       "id long, n long, one long, two long, prefix array<long>, parts array<int>"))

    # Equal sets form one class, which its smallest id stands for.
    filled = profiles.where("n > 0 and id is not null")
    leaders = filled.groupBy("one", "two", "n").agg(F.min("id").alias("leader"))
    classes = stored(filled.select("id", "one", "two", "n").join(leaders, ["one", "two", "n"]).select("id", "leader"))
    single = (filled.join(leaders.select(F.col("leader").alias("id")), "id", "left_semi").dropDuplicates(["id"])
              .select("id", "n", F.posexplode("prefix").alias("at", "token")))

    token = Window.partitionBy("token")
    shared = stored(single.withColumn("center", F.first(F.struct("id", "n", "at")).over(token.orderBy("at", "id")))
                    .withColumn("members", F.count("*").over(token)).where("members > 1").drop("members"))
    compare = Comparison(texts, profiles, size, percent)
    central = (shared.where((F.col("id") != F.col("center.id")) & _reachable(
        percent, F.col("n"), F.col("center.n"), F.col("at"), F.col("center.at")))
        .groupBy("id", F.col("center.id").alias("center")).agg(F.count("*").alias("tokens"))
        .groupBy("id").agg(F.max(F.struct("tokens", (-F.col("center")).alias("center"))).alias("best"))
        .select(F.col("id").alias("a"), (-F.col("best.center")).alias("b")))
    first_links = compare.links(central)
    groups = components(first_links)

    # What shares a prefix n-gram but not a group yet is compared too.
    placed = (shared.join(groups, "id", "left").withColumn("group", F.coalesce("root", "id")).drop("root", "center"))
    placed = stored(placed.withColumn("main", F.first("group").over(token.orderBy("at", "id")))
                    .withColumn("mixed", F.min("group").over(token) != F.max("group").over(token)).where("mixed").drop("mixed"))
    outside = F.col("group") != F.col("main")
    rest = (_token_pairs(placed.where(outside), placed, percent)
            .union(_token_pairs(placed.where(~outside), placed.where(outside), percent)).distinct())
    all_links = first_links.union(compare.links(rest))
    roots = components(all_links).withColumnRenamed("id", "leader")
    found = classes.distinct().join(roots, "leader", "left").select("id", F.coalesce("root", "leader").alias("component"))
    return (profiles.select("id", "n").join(found, "id", "left")
            .select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return group_near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
