"""Removal of every long byte string that a collection holds more than once.

Seeds that recur mark where repeats can lie. The suffixes that start at one
seed form an interval of the collection's suffix array; each is sorted by the
bytes that follow, and the bytes that precede it are its column of the
Burrows-Wheeler transform. Extending all intervals backward by one byte at a
time splits them by that column and makes their common prefixes longer; strings
of the least length that two suffixes of an interval share are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.llm.hashing import U64, anchors, prefix_hashes, range_hashes, text_pieces
from transferlake.llm.repeated_passages import later_in_batch, own_keys
from transferlake.session import ship_library

NOTHING = 0xFF  # stands beyond a text's ends; UTF-8 has no such byte
GROUP_ROWS = 100_000  # suffixes of one seed compared at once; larger groups are split and their strings counted


def _reach(at: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings of ``length`` that hold the seed at ``at``, inside its text."""
    return np.maximum(begin, at - (length - length // 2)), np.minimum(end, at + length)


def _seed_rows(length: int):
    seed = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            found = []
            for first, data, offsets in text_pieces(batch.column("text")):
                if len(data) < length:
                    continue
                sums = prefix_hashes(data)
                every = np.arange(len(data) - seed + 1)
                hashes = range_hashes(sums, every, every + seed)
                at = anchors(hashes, np.repeat(offsets[1:], np.diff(offsets)), seed, length)
                row = np.searchsorted(offsets, at, side="right") - 1
                low, high = _reach(at, offsets[row], offsets[row + 1], length)
                around = range_hashes(sums, low, high) + (at - low).astype(U64)
                found.append((hashes[at], around, ids[first + row], at - offsets[row]))
            if not found:
                continue
            keys, around, owners, spots = (np.concatenate(x) for x in zip(*found))
            both = own_keys(keys, around.view(np.int64), np.zeros(len(keys), dtype=np.int64))
            _, group, count = np.unique(both, return_inverse=True, return_counts=True)
            again = later_in_batch(both, owners, spots)
            yield pa.record_batch({
                "key": np.where(again, own_keys(keys, owners, spots), keys).view(np.int64),
                "around": around.view(np.int64), "id": owners, "at": spots.astype(np.int32),
                "n": np.minimum(count[group], 2).astype(np.int32)})

    return run


def _context_rows(length: int):
    seed = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column("spots").is_valid())
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            spots = batch.column("spots")
            for first, data, offsets in text_pieces(batch.column("text")):
                own = spots.slice(first, len(offsets) - 1)
                flat = own.flatten()
                row = np.repeat(np.arange(len(offsets) - 1), own.value_lengths().to_numpy(zero_copy_only=False))
                parts = flat.field("parts").to_numpy(zero_copy_only=False)
                pick = parts > 0
                row, parts = row[pick], parts[pick]
                at = flat.field("at").to_numpy(zero_copy_only=False)[pick] + offsets[row]
                if not len(at):
                    continue
                low, high = _reach(at, offsets[row], offsets[row + 1], length)
                sums = prefix_hashes(data)
                around = range_hashes(sums, low, high) + (at - low).astype(U64)
                raw = data.tobytes()
                yield pa.record_batch({
                    "key": range_hashes(sums, at, at + seed).view(np.int64),
                    "part": (around % parts.astype(U64)).astype(np.int32), "parts": parts.astype(np.int32),
                    "id": ids[first + row], "at": (at - offsets[row]).astype(np.int32),
                    "before": (at - low).astype(np.int32),
                    "bytes": pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())})

    return run


def expand_intervals(table: np.ndarray, group: np.ndarray, before: np.ndarray, after: np.ndarray,
                     length: int) -> np.ndarray:
    """Which strings of ``length`` recur within a group: [row, j] is the one starting j bytes before the seed.

    ``table`` has the bytes around each seed, which starts at column
    length - length // 2; ``before`` and ``after`` say how many on either side
    belong to the text. ``group`` has the seed's number and must be sorted.
    """
    middle = length - length // 2
    repeated = np.zeros((len(table), middle + 1), dtype=bool)
    follow = np.ascontiguousarray(np.pad(table[:, middle:], ((0, 0), (0, -length % 8)))).view(">u8")
    order = np.lexsort([*follow.T[::-1], group])
    ranked = table[order, middle:]
    differ = ranked[1:] != ranked[:-1]
    common = np.where(differ.any(1), differ.argmax(1), length)
    common[group[order][1:] != group[order][:-1]] = -1
    # Suffixes in order of interval, then of what follows the seed.
    interval, rank = group[order].astype(np.int64), np.arange(len(order))
    for j in range(middle + 1):
        if j:
            key = interval * 256 + table[order[rank], middle - j]
            step = np.argsort(key, kind="stable")
            rank, key = rank[step], key[step]
            interval = np.cumsum(np.concatenate([[0], key[1:] != key[:-1]]))
        run = np.concatenate([[0], np.cumsum(common < length - j)])[rank]
        same = interval[1:] == interval[:-1]
        match = same & (run[1:] == run[:-1])
        twice = np.zeros(len(rank), dtype=bool)
        twice[1:] |= match
        twice[:-1] |= match
        rows = order[rank[twice]]
        repeated[rows[(before[rows] >= j) & (after[rows] >= length - j)], j] = True
        # A suffix alone in its interval, or at its text's start, extends no further.
        alive = np.zeros(len(rank), dtype=bool)
        alive[1:] |= same
        alive[:-1] |= same
        alive &= before[order[rank]] > j
        rank, interval = rank[alive], interval[alive]
        if not len(rank):
            break
    return repeated


def _repeats(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated spans of some whole groups; of split groups also the hashes of all strings, to be counted across parts."""
    middle = length - length // 2
    key, part, before, at, parts = (rows[c].to_numpy() for c in ("key", "part", "before", "at", "parts"))
    ids = rows["id"].to_numpy()
    table = np.full((len(key), middle + length), NOTHING, dtype=np.uint8)
    after = np.zeros(len(key), dtype=np.int64)
    for k, raw in enumerate(rows["bytes"].to_pylist()):
        table[k, middle - before[k]:middle - before[k] + len(raw)] = np.frombuffer(raw, dtype=np.uint8)
        after[k] = len(raw) - before[k]
    changes = np.concatenate([[False], (key[1:] != key[:-1]) | (part[1:] != part[:-1])])
    repeated = expand_intervals(table, np.cumsum(changes), before, after, length)
    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    _, last = np.nonzero(edges == -1)
    spans = [(own_keys(key[row].view(U64), ids[row], at[row] - first), ids[row], at[row] - last + 1,
              at[row] - first + length, np.full(len(row), 2))]
    for k in np.flatnonzero(parts > 1):
        sums = prefix_hashes(table[k])
        j = np.arange(max(0, length - after[k]), min(before[k], middle) + 1)
        start = middle - j
        # A string that holds several seeds must not count as its own repeat, so the seed and its place are part of the key.
        spans.append((own_keys(range_hashes(sums, start, start + length), np.full(len(j), key[k]), j), np.full(len(j), ids[k]), at[k] - j,
                      at[k] - j + length, 1 + repeated[k, j]))
    hashes, owners, starts, ends, n = (np.concatenate(x) for x in zip(*spans))
    return pa.record_batch({"key": hashes.view(np.int64), "id": owners.astype(np.int64),
                            "start": starts.astype(np.int32), "end": ends.astype(np.int32), "n": n.astype(np.int32)})


def _expand(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += batch.num_rows
            if size < GROUP_ROWS // 4:
                continue
            rows = pa.Table.from_batches(waiting)
            key, part = rows["key"].to_numpy(), rows["part"].to_numpy()
            last = np.flatnonzero((key != key[-1]) | (part != part[-1]))
            whole = int(last[-1]) + 1 if len(last) else 0
            if whole:
                yield _repeats(rows.slice(0, whole), length)
            waiting, size = rows.slice(whole).to_batches(), len(rows) - whole
        if size:
            yield _repeats(pa.Table.from_batches(waiting), length)

    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept, sizes = [], [], [], []
            spots, found = batch.column("spots"), batch.column("spans")
            for first, data, offsets in text_pieces(batch.column("text")):
                for k in range(len(offsets) - 1):
                    raw = data[offsets[k]:offsets[k + 1]]
                    depth = np.zeros(len(raw) + 1, dtype=np.int32)
                    if spots[first + k].is_valid:
                        own = spots[first + k].values
                        at = own.field("at").to_numpy(zero_copy_only=False)[
                            own.field("settled").to_numpy(zero_copy_only=False)]
                        low, high = _reach(at, np.int64(0), np.int64(len(raw)), length)
                        np.add.at(depth, low, 1)
                        np.subtract.at(depth, high, 1)
                    if found[first + k].is_valid:
                        own = found[first + k].values
                        np.add.at(depth, own.field("start").to_numpy(), 1)
                        np.subtract.at(depth, own.field("end").to_numpy(), 1)
                    gone = np.cumsum(depth)[:-1] > 0
                    edges = np.flatnonzero(np.diff(np.pad(gone.astype(np.int8), 1)))
                    sizes.append(len(raw))
                    removed.append(int(gone.sum()))
                    spans.append([{"start": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])])
                    kept.append(raw[~gone].tobytes())
            yield pa.record_batch({
                "id": batch.column("id"), "n_bytes": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
                "removed": pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                "kept": pa.array(kept, pa.binary())})

    return run


def remove_repeated_bytes(docs: DataFrame, length: int = 200, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Cut every string of ``length`` UTF-8 bytes that starts anywhere else too, all its occurrences included.

    Returns one row per input row: the id, ``n_bytes``, ``n_removed``,
    ``removed`` (maximal byte spans, end exclusive) and ``kept`` (the remaining
    bytes, which may begin or end inside a character).

    Null and empty texts have no bytes. Ids are whole numbers; a row without
    an id stays whole, and rows that repeat an id are copies of each other.
    Other columns of ``docs`` are ignored.
    """
    if length < 16:
        raise ValueError("length must be at least 16 bytes")
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text"))
    seeds = texts.where("id is not null").mapInArrow(_seed_rows(length), "key long, around long, id long, at int, n int")
    same, group = Window.partitionBy("key", "around"), Window.partitionBy("key")
    spots = (seeds.withColumn("turn", F.row_number().over(same.orderBy("id", "at")))
             .withColumn("settled", F.sum("n").over(same) > 1)
             .withColumn("varied", F.min("around").over(group) != F.max("around").over(group))
             .withColumn("parts", F.ceil(F.count("*").over(group) / GROUP_ROWS).cast("int"))
             .where("settled or varied")
             .select("id", F.struct("at", "settled", F.when(F.col("varied") & (F.col("turn") == 1), F.col("parts"))
                                    .otherwise(0).alias("parts")).alias("spot"))
             .groupBy("id").agg(F.collect_list("spot").alias("spots")))
    marked = texts.join(spots, "id", "left")
    spans = (marked.mapInArrow(_context_rows(length), "key long, part int, parts int, id long, at int, before int, bytes binary")
             .repartition("key", "part").sortWithinPartitions("key", "part")
             .mapInArrow(_expand(length), "key long, id long, start int, end int, n int")
             .withColumn("n", F.sum("n").over(Window.partitionBy("key"))).where("n > 1")
             .groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans")))
    return (marked.join(spans, "id", "left")
            .mapInArrow(_cut(length), "id long, n_bytes long, n_removed long, "
                                      "removed array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("id", id_col))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that the collection holds more than once, as a digest."""
    return remove_repeated_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
