"""Search for benchmark items inside documents.

Every item-sized window that could be similar enough gets a SimHash
fingerprint. Fingerprints are cut into blocks; two that differ in at most
``RADIUS`` bits agree, but for a few bits, in at least one block, so an equality
join on blocks with those bits flipped finds all of them. The pairs are then
compared by their shingles, each weighted by how often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.llm.hashing import LOWER, U64, mix, text_pieces, window_hashes, word_hashes
from transferlake.llm.storage import stored
from transferlake.session import ship_library

SHINGLE = 5
RADIUS = 15
BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS
SCREEN_BITS = 24

FLIPS = np.array([sum(1 << b for b in bits) for n in range(RADIUS // BLOCKS + 1)
                  for bits in combinations(range(BLOCK_BITS), n)], dtype=np.int32)


def fingerprints(words: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """SimHash of the words of each range: every bit follows the majority of its words' hashes."""
    if not len(starts):
        return np.zeros(0, dtype=np.int64)
    used = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(used, starts, 1)
    np.subtract.at(used, stops, 1)
    used = np.cumsum(used)[:-1] > 0
    place = np.concatenate([[0], np.cumsum(used)])
    bits = np.unpackbits(mix(words[used]).view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.zeros((len(bits) + 1, 64), dtype=np.int32)
    np.cumsum(bits, axis=0, out=sums[1:])
    ones = sums[place[stops]] - sums[place[starts]]
    return np.packbits(2 * ones > (stops - starts)[:, None], axis=1).view(np.int64).ravel()


def numbered(shingles: np.ndarray) -> np.ndarray:
    """Shingles told apart by their occurrence, so that sets of them compare as weighted sets."""
    order = np.argsort(shingles, kind="stable")
    ranked = shingles[order]
    same = np.concatenate([[False], ranked[1:] == ranked[:-1]])
    if not same.any():
        return shingles
    head = np.maximum.accumulate(np.where(same, 0, np.arange(len(ranked))))
    out = shingles.copy()
    out[order] = np.where(same, mix(ranked + (np.arange(len(ranked)) - head).astype(U64)), ranked)
    return out


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_pieces(batch.column("text")):
            words, _, _, firsts = word_hashes(LOWER[data], offsets)
            sizes = np.diff(firsts)
            keep = np.flatnonzero(sizes)
            widths = np.minimum(sizes[keep], SHINGLE)
            shingles = {width: window_hashes(words, width) for width in np.unique(widths).tolist()}
            lists = [numbered(shingles[width][a:b - width + 1]).view(np.int64)
                     for a, b, width in zip(firsts[keep], firsts[keep + 1], widths.tolist())]
            yield pa.record_batch({
                "item": batch.column("item").take(pa.array(first + keep)),
                "size": sizes[keep].astype(np.int32),
                "print": fingerprints(words, firsts[keep], firsts[keep + 1]),
                "shingles": pa.array(lists, pa.list_(pa.int64()))})


def _window_rows(screen: np.ndarray, lengths: list[int], similarity: float):
    by_width: dict[int, list[int]] = {}
    for length in lengths:
        by_width.setdefault(min(length, SHINGLE), []).append(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_pieces(batch.column("text")):
                words, _, _, firsts = word_hashes(LOWER[data], offsets)
                sizes = np.diff(firsts)
                end = np.repeat(firsts[1:], sizes)
                for width, sought in by_width.items():
                    if len(words) < width:
                        continue
                    shingles = window_hashes(words, width)
                    bit = shingles & U64((1 << SCREEN_BITS) - 1)
                    known = (screen[(bit >> U64(6)).astype(np.int64)] >> (bit & U64(63))) & U64(1) > 0
                    known &= np.arange(len(shingles)) + width <= end[:len(shingles)]
                    at = np.flatnonzero(known)
                    seen = np.concatenate([[0], np.cumsum(known)])
                    starts, stops, wanted = [], [], []
                    for length in sought:
                        stop = np.minimum(at + length, end[at])
                        full = length - width + 1
                        enough = seen[stop - width + 1] - seen[at] >= similarity * full
                        starts.append(at[enough])
                        stops.append(stop[enough])
                        wanted.append(np.full(int(enough.sum()), length, dtype=np.int32))
                    starts, stops, wanted = (np.concatenate(x) for x in (starts, stops, wanted))
                    if not len(starts):
                        continue
                    row = np.searchsorted(firsts, starts, side="right") - 1
                    lists = [numbered(shingles[a:b - width + 1]).view(np.int64) for a, b in zip(starts, stops)]
                    yield pa.record_batch({
                        "id": batch.column("id").take(pa.array(first + row)),
                        "start": (starts - firsts[row]).astype(np.int32), "words": (stops - starts).astype(np.int32),
                        "size": wanted, "print": fingerprints(words, starts, stops),
                        "shingles": pa.array(lists, pa.list_(pa.int64()))})

    return run


def _blocks(print_: str):
    """The fingerprint's blocks, numbered."""
    mask = F.lit((1 << BLOCK_BITS) - 1)
    return F.posexplode(F.array(*[F.shiftrightunsigned(F.col(print_), BLOCK_BITS * k).bitwiseAND(mask).cast("int")
                                  for k in range(BLOCKS)])).alias("block", "bits")


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """Find the passages of documents that repeat a benchmark item.

    Texts are compared by 5-word shingles, ignoring the case of A to Z; a
    passage matches if its weighted Jaccard similarity with the item is at
    least ``similarity``. An item of under five words is one shingle, so it is
    found wherever its whole word sequence stands; leave out of ``benchmark``
    short items that are ordinary language. Items and texts without words
    match nothing.

    Returns the best passage per document and item: both ids, ``start_word``,
    ``n_words`` and ``similarity``. Documents without a match have no row.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    kind = lambda df, c: df.schema[c].dataType.simpleString()
    items = stored(benchmark.select(F.col(quoted(item_col)).alias("item"), F.col(quoted(item_text_col)).alias("text"))
                   .mapInArrow(_item_rows, f"item {kind(benchmark, item_col)}, size int, print long, shingles array<long>"))
    # One bit per shingle hash, at most 2 ** 24 of them: 2 MB however many items there are.
    place = F.explode("shingles").alias("h")
    bits = (items.select(place).select(F.col("h").bitwiseAND(F.lit((1 << SCREEN_BITS) - 1)).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 as int)))").alias("bits")).collect())
    screen = np.zeros(1 << (SCREEN_BITS - 6), dtype=np.int64)
    for r in bits:
        screen[r["word"]] = r["bits"]
    lengths = sorted(r["size"] for r in items.select("size").distinct().collect())

    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    windows = stored(texts.mapInArrow(
        _window_rows(screen.view(U64), lengths, similarity) if lengths else lambda batches: iter(()),
        f"id {kind(docs, id_col)}, start int, words int, size int, print long, shingles array<long>"))

    flips = F.explode(F.array(*[F.lit(int(x)) for x in FLIPS])).alias("flip")
    probes = (items.select("item", "size", "print", _blocks("print")).select("*", flips)
              .select("item", "size", F.col("print").alias("item_print"), "block",
                      F.col("bits").bitwiseXOR(F.col("flip")).alias("bits")))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    pairs = (windows.select("id", "start", "size", "print", _blocks("print"))
             .join(probes, ["block", "bits", "size"]).where(near).select("id", "start", "size", "item").distinct())

    common = F.size(F.array_intersect("w.shingles", "i.shingles"))
    compared = (pairs.alias("p")
                .join(windows.alias("w"), F.col("p.id").eqNullSafe(F.col("w.id")) & (F.col("p.start") == F.col("w.start"))
                      & (F.col("p.size") == F.col("w.size")))
                .join(items.alias("i"), F.col("p.item").eqNullSafe(F.col("i.item")))
                .select("p.id", "p.item", "p.start", "w.words",
                        (common / (F.size("w.shingles") + F.size("i.shingles") - common)).alias("similarity"))
                .where(F.col("similarity") >= similarity))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("before"), "words")).alias("best")
    return compared.groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("best.before")).alias("start_word"),
        F.col("best.words").alias("n_words"), F.col("best.similarity").alias("similarity"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that repeats a benchmark item, with the passage."""
    return find_benchmark_items(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                                spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
