"""A quality score learned from pairs of documents, of which one is preferred."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.llm.hashing import U64, mix, text_pieces, window_hashes, word_hashes
from transferlake.llm.labels import fit_logistic, fold, labelled_sample
from transferlake.llm.storage import stored
from transferlake.session import ship_library

CHARACTER_CLASSES = [b"#*$%&", b"!", b"|<>{}[]\\^~=", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"\n",
                     b"@/_+-"]


def _distinct_share(hashes: np.ndarray, row: np.ndarray, rows: int, total: np.ndarray) -> np.ndarray:
    """Distinct hashes of each row, as a share of its hashes."""
    tagged = np.sort(mix(hashes ^ mix(row.astype(U64) + U64(1))) & U64(0xFFFFFFFFFFFF0000) | (row % 65536).astype(U64))
    first = np.ones(len(tagged), dtype=bool)
    first[1:] = tagged[1:] != tagged[:-1]
    return np.bincount((tagged[first] & U64(0xFFFF)).astype(np.int64), minlength=rows)[:rows] / np.maximum(total, 1)


def style_features(column: pa.Array) -> np.ndarray:
    """Style of each text: character classes, word length, variety of words and phrases, and size."""
    table = []
    for _, data, offsets in text_pieces(column):
        rows = len(offsets) - 1
        words, starts, ends, firsts = word_hashes(data, offsets)
        sizes = np.diff(firsts)
        row = np.repeat(np.arange(rows), sizes)
        chars = np.maximum(np.bincount(row, weights=ends - starts, minlength=rows), 1)
        counts = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])])
        shares = [counts[:, list(c)].sum(1) / chars for c in CHARACTER_CLASSES]
        phrases = window_hashes(words, 3)
        inside = np.arange(len(phrases)) + 3 <= np.repeat(firsts[1:], sizes)[:len(phrases)]
        varied = _distinct_share(words, row, rows, sizes)
        new = _distinct_share(phrases[inside], row[:len(phrases)][inside], rows, np.maximum(sizes - 2, 0))
        new = np.where(sizes > 2, new, 1.0)
        table.append(np.column_stack([
            *shares, *np.sqrt(shares), counts[:, 128:].sum(1) / chars, np.log(chars / np.maximum(sizes, 1)),
            varied, new, new ** 4, np.log1p(sizes), 1 / (1 + sizes)]))
    return np.concatenate(table) if table else np.zeros((0, 0))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            found = style_features(batch.column("text"))
            flat = pa.array(found.astype(np.float32).ravel())
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1])
            yield pa.record_batch({"id": batch.column("id"), "features": pa.ListArray.from_arrays(offsets, flat)})


class PairwiseRanking:
    """Bradley-Terry strengths: the chance that one document beats another grows with their score difference."""

    def __init__(self, good: np.ndarray, bad: np.ndarray, pairs: int, seed: int):
        both = np.concatenate([good, bad])
        self.scale = both.std(0) + 1e-6 if len(both) else 1.0
        self.weights, self.cut, self.spread = np.zeros(both.shape[1]), 0.0, 1.0
        if not len(good) or not len(bad):
            return
        rng = np.random.default_rng(seed)
        a, b = rng.integers(0, len(good), pairs), rng.integers(0, len(bad), pairs)
        difference = (good[a] - bad[b]) / self.scale
        turned = rng.random(pairs) < 0.5
        difference[turned] *= -1
        self.weights = fit_logistic(difference, 1.0 - turned, ridge=1e-3)
        g, b = self.raw(good), self.raw(bad)
        levels = np.quantile(np.concatenate([g, b]), np.linspace(0, 1, 1001))
        # The quantile at which the two groups are told apart best; the middle one of equals.
        right = [(g >= x).mean() + (b < x).mean() for x in levels]
        best = np.flatnonzero(np.isclose(right, max(right)))
        self.cut = float(levels[best].mean())
        self.spread = float(np.median(np.abs(np.concatenate([g, b]) - self.cut))) / 3 + 1e-6

    def raw(self, features: np.ndarray) -> np.ndarray:
        return features / self.scale @ self.weights


def rank_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 sample: int = 10_000, pairs: int = 100_000, seed: int = 11) -> DataFrame:
    """Score the quality of texts from 0 to 1 by what sets good documents apart from bad ones.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null is no
    label). At most ``sample`` good and ``sample`` bad documents are learned
    from, and none of the third that is held out. From ``pairs`` of a good and a bad one, logistic
    loss on their feature differences gives each feature its weight. A score
    of 0.5 stands at the quantile of the scores that parts the groups best.

    Returns one row per input row: the id, ``held_out``, ``score`` and
    ``predicted``. Texts without words score 0. Without labels of both kinds
    every text that has words scores 0.5. Other columns of ``docs`` are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text"))
    measured = stored(texts.mapInArrow(_measure, "id long, features array<float>"))
    known = [np.array([r[0] for r in measured.join(F.broadcast(labelled_sample(labels, "quality", v, sample)),
                                                   F.col("id") == F.col("doc_id")).orderBy("id")
                       .select("features").limit(sample).collect()], dtype=float) for v in (1, 0)]
    width = max((k.shape[1] for k in known if k.ndim == 2), default=1)
    model = PairwiseRanking(*[k if k.ndim == 2 else np.zeros((0, width)) for k in known], pairs, seed)
    weights = model.weights / model.scale / model.spread
    terms = F.zip_with("features", F.array(*[F.lit(float(w)) for w in weights]), lambda f, w: f * F.coalesce(w, F.lit(0.0)))
    raw = F.aggregate(terms, F.lit(-model.cut / model.spread), lambda a, x: a + x)
    score = F.when(F.element_at("features", -1) >= 1, 0.0).otherwise(1 / (1 + F.exp(-raw)))
    return (measured.select("id", (fold(F.col("id")) == 1).alias("held_out"), score.alias("score"))
            .select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labelled ones."""
    return rank_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                        spark.read.parquet(f"{tables_dir}/labels.parquet"))
