"""Removal of passages that already appeared earlier in a collection.

The search has two levels. Seeds of a quarter of the passage length that occur
once only can't lie in a repeated passage; where a seed repeats, the windows
around it are compared again at the full length. Longer repeats are unions of repeated full-length windows, so no
candidate is left after that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transferlake.llm.hashing import (U64, anchors, mix, sliding, text_pieces, window_hashes,
                                      word_hashes)
from transferlake.session import ship_library


def own_keys(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys that no other row has, for rows whose group is already settled."""
    return mix(keys + mix(ids.astype(U64) * U64(0x9FB21C651E98DF25) + at.astype(U64)))


def later_in_batch(keys: np.ndarray, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the same key has a row of smaller (id, position) in this batch."""
    order = np.lexsort((at, ids, keys))
    k, i, a = keys[order], ids[order], at[order]
    again = np.zeros(len(keys), dtype=bool)
    if len(keys):
        head = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
        first = np.repeat(head, np.diff(np.append(head, len(k))))
        again[order] = (i != i[first]) | (a != a[first])
    return again


def _seed_rows(length: int):
    seed = length // 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            keys, owners, spots = [], [], []
            for first, data, offsets in text_pieces(batch.column("text")):
                words, _, _, firsts = word_hashes(data, offsets)
                sizes = np.diff(firsts)
                seeds = window_hashes(words, seed)
                at = anchors(seeds, np.repeat(firsts[1:], sizes), seed, length)
                row = np.repeat(np.arange(len(sizes)), sizes)[at]
                keys.append(seeds[at])
                owners.append(ids[first + row])
                spots.append(at - firsts[row])
            if not keys:
                continue
            keys, owners, spots = (np.concatenate(x) for x in (keys, owners, spots))
            _, group, count = np.unique(keys, return_inverse=True, return_counts=True)
            again = later_in_batch(keys, owners, spots)
            yield pa.record_batch({
                "key": np.where(again, own_keys(keys, owners, spots), keys).view(np.int64),
                "id": owners, "at": spots.astype(np.int32),
                "n": np.minimum(count[group], 2).astype(np.int32)})

    return run


def _window_rows(length: int):
    seed = length // 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("spots").is_valid())
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            spots = batch.column("spots")
            keys, owners, starts = [], [], []
            for first, data, offsets in text_pieces(batch.column("text")):
                words, _, _, firsts = word_hashes(data, offsets)
                windows = len(words) - length + 1
                if windows < 1:
                    continue
                sizes = np.diff(firsts)
                row = np.repeat(np.arange(len(sizes)), sizes)[:windows]
                seeds = window_hashes(words, seed)
                own = spots.slice(first, len(sizes))
                lengths = own.value_lengths().to_numpy(zero_copy_only=False)
                marked = np.zeros(len(seeds), dtype=bool)
                marked[own.flatten().to_numpy(zero_copy_only=False) + np.repeat(firsts[:-1], lengths)] = True
                smallest = sliding(np.minimum, seeds, length - seed + 1)
                repeated = sliding(np.minimum, np.where(marked, seeds, U64(0xFFFFFFFFFFFFFFFF)), length - seed + 1)
                at = np.flatnonzero((smallest == repeated) & (np.arange(windows) + length <= firsts[1:][row]))
                keys.append(window_hashes(words, length)[at])
                owners.append(ids[first + row[at]])
                starts.append(at - firsts[row[at]])
            if not keys:
                continue
            keys, owners, starts = (np.concatenate(x) for x in (keys, owners, starts))
            later = later_in_batch(keys, owners, starts)
            yield pa.record_batch({
                "key": np.where(later, own_keys(keys, owners, starts), keys).view(np.int64),
                "id": owners, "at": starts.astype(np.int32), "later": later})

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from transferlake.llm.hashing import split_words

        for batch in batches:
            spots, sizes, removed, spans, kept = batch.column("spots"), [], [], [], []
            for first, data, offsets in text_pieces(batch.column("text")):
                starts, ends, firsts = split_words(data, offsets)
                own = spots.slice(first, len(offsets) - 1)
                for k in range(len(offsets) - 1):
                    a, b = firsts[k], firsts[k + 1]
                    gone = np.zeros(b - a + 1, dtype=np.int64)
                    if own[k].is_valid:
                        at = own[k].values.to_numpy(zero_copy_only=False)
                        np.add.at(gone, at, 1)
                        np.subtract.at(gone, at[at + length <= b - a] + length, 1)
                    gone = np.cumsum(gone)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
                    sizes.append(b - a)
                    removed.append(int(gone.sum()))
                    spans.append([{"start": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])])
                    stay = np.flatnonzero(~gone) + a
                    raw = data[offsets[k]:offsets[k + 1]].tobytes()
                    if len(stay) == b - a:
                        kept.append(b" ".join(raw.split()).decode())
                    else:
                        base = offsets[k]
                        kept.append(b" ".join([raw[x:y] for x, y in zip((starts[stay] - base).tolist(),
                                                                        (ends[stay] - base).tolist())]).decode())
            yield pa.record_batch({
                "id": batch.column("id"), "n_words": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                "kept_text": pa.array(kept, pa.string())})

    return run


def remove_repeated_passages(docs: DataFrame, length: int = 20, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Cut every passage of ``length`` words that starts earlier in the collection.

    Earlier means in a document of smaller id, or at a smaller word position
    of the same document. Returns one row per input row: the id, ``n_words``,
    ``n_removed``, ``removed`` (word spans, end exclusive) and ``kept_text``
    (the remaining words joined by single spaces).

    Null and empty texts have no words. Texts shorter than ``length`` keep all
    of theirs. Ids are whole numbers; a row without an id stays whole, and
    rows that repeat an id with the same text count as one document. Other
    columns of ``docs`` are ignored.
    """
    if length < 4:
        raise ValueError("length must be at least 4 words")
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    seeds = (texts.where("id is not null")
             .mapInArrow(_seed_rows(length), "key long, id long, at int, n int"))
    repeated = (seeds.withColumn("n", F.sum("n").over(Window.partitionBy("key"))).where("n > 1")
                .groupBy("id").agg(F.collect_list("at").alias("spots")))
    windows = (texts.join(repeated, "id", "left")
               .mapInArrow(_window_rows(length), "key long, id long, at int, later boolean"))
    place = F.rank().over(Window.partitionBy("key").orderBy("id", "at"))
    covered = (windows.withColumn("place", place).where("later or place > 1")
               .groupBy("id").agg(F.collect_list("at").alias("spots")))
    return (texts.join(covered, "id", "left")
            .mapInArrow(_cut(length), "id long, n_words long, n_removed long, "
                                      "removed array<struct<start:int,end:int>>, kept_text string")
            .withColumnRenamed("id", id_col))


def first_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 20-word passages that stand earlier in the collection, as a digest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
