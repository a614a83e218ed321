"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Vectors are cut into equal parts, and each part position learns its own
codebook by a few rounds of assigning parts and averaging them. A task sorts the
distinct parts of a batch, which lays out their trie, and walks it depth first:
parts that begin alike share the distances summed over their common beginning.
Only sums per entry leave a task, so that no vector is ever shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.llm.storage import stored
from transferlake.session import ship_library

SCALE = 256
LARGEST = 1 << 26  # scaled components beyond this are cut to it, which keeps all sums whole numbers of 64 bits
BLOCK = 4096  # leaves visited together


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct parts, the leaf of every part, and each leaf's nearest entry and squared distance.

    ``parts`` is (n, width) and ``entries`` (k, width), whole numbers. Ties go
    to the lower entry. A leaf is a distinct part, in lexicographic order.
    """
    order = np.lexsort(parts.T[::-1])
    rows = parts[order]
    fresh = np.ones(rows.shape, dtype=bool)  # where a trie node of this depth begins
    fresh[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
    leaf = np.empty(len(rows), dtype=np.int64)
    leaf[order] = np.cumsum(fresh[:, -1]) - 1
    width = rows.shape[1]
    path = np.zeros((width, len(entries)), dtype=np.int64)  # distances summed down to the node visited last
    best, error = [], []
    for begin in range(0, len(rows), BLOCK):
        new, block = fresh[begin:begin + BLOCK], rows[begin:begin + BLOCK]
        above = np.zeros((1, len(entries)), dtype=np.int64)
        parent = np.zeros(len(block), dtype=np.int64)
        for depth in range(width):
            at = np.flatnonzero(new[:, depth])
            gap = block[at, depth][:, None] - entries[None, :, depth]
            above = np.concatenate([path[depth:depth + 1], above[parent[at]] + gap * gap])
            path[depth] = above[-1]
            parent = np.cumsum(new[:, depth])
        best.append(above[1:].argmin(axis=1))
        error.append(above[1:].min(axis=1))
    return rows[fresh[:, -1]], leaf, np.concatenate(best), np.concatenate(error)


def _vectors(batch: pa.RecordBatch, shape: tuple[int, int, int]) -> np.ndarray:
    """The batch's vectors as (part position, row, width)."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    return values.reshape(-1, shape[0], shape[2]).transpose(1, 0, 2)


def _entry_sums(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            for position, parts in enumerate(_vectors(batch, codebooks.shape)):
                leaves, leaf, best, _ = nearest_entries(parts, codebooks[position])
                weight = np.bincount(leaf, minlength=len(leaves))[:, None]
                np.add.at(totals[position], best, np.hstack([leaves * weight, weight]))
        spots = np.flatnonzero(totals)
        yield pa.record_batch({"spot": spots, "total": totals.ravel()[spots]})

    return run


def _codes(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            codes = np.empty((batch.num_rows, len(codebooks)), dtype=np.uint8)
            errors = np.zeros(batch.num_rows, dtype=np.int64)
            for position, parts in enumerate(_vectors(batch, codebooks.shape)):
                _, leaf, best, error = nearest_entries(parts, codebooks[position])
                codes[:, position] = best[leaf]
                errors += error[leaf]
            text, size = codes.tobytes().hex(), 2 * len(codebooks)
            yield pa.record_batch({"id": batch.column("id"), "label": batch.column("label"),
                                   "code": [text[k:k + size] for k in range(0, len(text), size)], "error": errors})

    return run


def _averaged(codebooks: np.ndarray, vectors: DataFrame) -> np.ndarray:
    """The codebooks with every entry replaced by the floored mean of its parts; unused entries stay."""
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), dtype=np.int64)
    found = vectors.select("vector").mapInArrow(_entry_sums(codebooks), "spot long, total long")
    for row in found.groupBy("spot").agg(F.sum("total").alias("total")).collect():  # as many as the codebooks have numbers
        sums.ravel()[row["spot"]] = row["total"]
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), codebooks)


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str, n_parts: int) -> DataFrame:
    """(id, label, vector): components as whole numbers, without the rows that can't be compressed."""
    limit = F.lit(float(LARGEST))
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col(quoted(vector_col)).cast("array<double>")
    whole = lambda x: F.floor(F.greatest(F.least(x * SCALE, limit), -limit)).cast("int")
    rows = stored(df.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(label_col)).alias("label"), vector.alias("vector"))
                  .where(F.forall("vector", sound) & (F.size("vector") > 0) & (F.size("vector") % n_parts == 0))
                  .withColumn("vector", F.transform("vector", whole)))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0))


def compress_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     n_parts: int = 16, n_entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Replace every vector by the numbers of its parts' nearest codebook entries.

    Components x count as floor(256 * x). The codebooks start as the parts of
    the ``n_entries`` vectors of smallest id (at most 256) and are averaged
    ``rounds`` times over all vectors.

    Returns the codes and the codebooks (part position, entry, place in the
    part). The codes have one row per usable row of ``df``: id, label, ``code``
    (two hex digits per part), ``error`` (squared distance to the entries) and
    ``label_error`` (the errors summed over equal labels, nulls together).

    Rows are left out when their vector is null or empty, holds null, NaN or
    infinite components, has a length that ``n_parts`` doesn't divide, or another
    length than most. Repeated rows and ids count as often as they stand. Other
    columns are ignored. An empty table gives no codes and empty codebooks.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("n_entries must lie between 1 and 256")
    ship_library(df.sparkSession)
    vectors = usable_vectors(df, id_col, vector_col, label_col, n_parts)
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").select("vector").limit(n_entries).collect()
    start = np.array([r["vector"] for r in first], dtype=np.int64).reshape(len(first), n_parts, -1 if first else 0)
    codebooks = start.transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        codebooks = _averaged(codebooks, vectors)
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    codes = stored(vectors.mapInArrow(_codes(codebooks), f"id {kinds['id']}, label {kinds['label']}, code string, error long"))
    by_label = stored(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    result = (codes.alias("c").join(by_label.alias("s"), F.col("c.label").eqNullSafe(F.col("s.label")))
              .select(F.col("id").alias(id_col), F.col("c.label").alias(label_col), "code", "error", "label_error"))
    return result, codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable embedding as 16 codes of 64 entries, with its error and a digest of the codebooks."""
    codes, codebooks = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
