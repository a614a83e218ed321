"""Toxicity scores from two language models with a common backoff.

One Kneser-Ney model of word spelling is counted on toxic documents, one on
ordinary ones. Both back off to the same lower-order model, whose continuation
counts come from the whole collection; what neither model has seen therefore
weighs nothing, however rare it is. A text is judged by the two log-likelihoods
per word, compared over the whole text and over its most toxic short window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.llm.hashing import LOWER, U64, text_pieces, word_hashes
from transferlake.llm.labels import fit_logistic, fold, labelled_sample, sigmoid
from transferlake.llm.storage import stored
from transferlake.session import ship_library

ORDER = 7
LOW_ORDER = 3
DISCOUNT = 0.9
WINDOW = 2  # words; longer windows dilute a single expression
EVIDENCE = ("window", "whole", "size")


def lower_pieces(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, data, offsets in text_pieces(column, 1 << 20):
        yield first, LOWER[data], offsets


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All byte grams of the given words, each with its end mark, and where each word's grams begin.

    A gram packs ORDER bytes into one number; before a word stand a space and zeros.
    """
    sizes = ends - starts + 1
    heads = np.cumsum(sizes + ORDER - 1) - sizes
    padded = np.zeros(int((sizes + ORDER - 1).sum()), dtype=np.uint8)
    begins = np.cumsum(sizes) - sizes
    spot = np.arange(int(sizes.sum())) - np.repeat(begins - heads, sizes)
    source = np.arange(len(spot)) - np.repeat(begins - starts, sizes)
    padded[spot] = data[np.minimum(source, len(data) - 1)]
    padded[heads + sizes - 1] = 32
    padded[heads - 1] = 32
    grams = np.zeros(len(spot), dtype=U64)
    for back in range(ORDER - 1, -1, -1):
        grams = (grams << U64(8)) | padded[spot - back]
    return grams, begins


def _count_grams(with_class: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label = batch.column("toxic").to_numpy(zero_copy_only=False) if with_class else None
            for first, data, offsets in lower_pieces(batch.column("text")):
                words, starts, ends, firsts = word_hashes(data, offsets)
                if not len(words):
                    continue
                row = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
                for value in (0, 1) if with_class else (0,):
                    own = np.flatnonzero(label[first + row] == value) if with_class else np.arange(len(words))
                    if not len(own):
                        continue
                    _, one, count = np.unique(words[own], return_index=True, return_counts=True)
                    grams, begins = word_grams(data, starts[own[one]], ends[own[one]])
                    if not with_class:
                        yield pa.record_batch({"gram": np.unique(grams).view(np.int64)})
                        continue
                    times = np.repeat(count, np.diff(np.append(begins, len(grams))))
                    distinct, place = np.unique(grams, return_inverse=True)
                    yield pa.record_batch({"gram": distinct.view(np.int64),
                                           "toxic": np.full(len(distinct), value, dtype=np.int32),
                                           "n": np.bincount(place, weights=times).astype(np.int64)})

    return run


def _shared_backoff(grams: np.ndarray, middle: dict[str, np.ndarray], low: dict[str, np.ndarray]) -> np.ndarray:
    """Chance of each gram's last byte after the bytes before it, by continuation counts of the whole collection."""
    def level(table: dict[str, np.ndarray], order: int, below: np.ndarray) -> np.ndarray:
        if not len(table["key"]):
            return below
        key = grams & U64((1 << 8 * order) - 1)
        at = np.minimum(np.searchsorted(table["key"], key), len(table["key"]) - 1)
        hit = table["key"][at] == key
        n, total, kinds = (np.where(hit, table[c][at], d) for c, d in (("n", 0), ("total", 1), ("kinds", 1)))
        share = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * kinds * below) / total
        return np.where(hit, share, below)

    return level(middle, ORDER - 1, level(low, LOW_ORDER, np.full(len(grams), 1 / 256)))


class TwoModels:
    """Log-likelihood ratios, toxic to ordinary, of every gram and of grams new to a known context."""

    def __init__(self, counts: dict[str, np.ndarray], middle: dict[str, np.ndarray], low: dict[str, np.ndarray]):
        self.grams = counts["key"]
        context = self.grams >> U64(8)
        self.contexts, place = np.unique(context, return_inverse=True)
        below = _shared_backoff(self.grams, middle, low)
        self.of_gram, self.of_context = np.zeros(len(self.grams)), np.zeros(len(self.contexts))
        for n, sign in ((counts["toxic"], 1.0), (counts["ordinary"], -1.0)):
            total = np.bincount(place, weights=n, minlength=len(self.contexts))
            kinds = np.bincount(place, weights=n > 0, minlength=len(self.contexts))
            backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
            known = np.maximum(n - DISCOUNT, 0) / np.maximum(total, 1)[place]
            self.of_gram += sign * np.log(known + backoff[place] * below)
            self.of_context += sign * np.log(backoff)

    def ratios(self, grams: np.ndarray) -> np.ndarray:
        if not len(self.grams):
            return np.zeros(len(grams))
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        out = self.of_gram[at]
        new = np.flatnonzero(self.grams[at] != grams)
        context = grams[new] >> U64(8)
        near = np.minimum(np.searchsorted(self.contexts, context), len(self.contexts) - 1)
        out[new] = np.where(self.contexts[near] == context, self.of_context[near], 0.0)
        return out

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Per text: log-likelihood ratio per word of its most toxic window and of the whole; its number of words."""
        table = []
        for _, data, offsets in lower_pieces(column):
            rows = len(offsets) - 1
            words, starts, ends, firsts = word_hashes(data, offsets)
            out = np.zeros((rows, len(EVIDENCE)))
            sizes = np.diff(firsts)
            full = np.flatnonzero(sizes)
            if len(full):
                _, one, place = np.unique(words, return_index=True, return_inverse=True)
                grams, begins = word_grams(data, starts[one], ends[one])
                ratio = np.add.reduceat(self.ratios(grams), begins)[place]
                sums = np.concatenate([[0.0], np.cumsum(ratio)])
                stop = np.minimum(np.arange(len(words)) + WINDOW, np.repeat(firsts[1:], sizes))
                window = (sums[stop] - sums[:-1]) / WINDOW
                out[full] = np.column_stack([np.maximum.reduceat(window, firsts[:-1][full]),
                                             (sums[firsts[1:]] - sums[firsts[:-1]])[full] / sizes[full], sizes[full]])
            table.append(out)
        return np.concatenate(table) if table else np.zeros((0, len(EVIDENCE)))


def _evidence_rows(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.value.evidence(batch.column("text"))
            yield pa.record_batch({"id": batch.column("id"), **{c: found[:, k] for k, c in enumerate(EVIDENCE)}})

    return run


def sorted_columns(table: DataFrame) -> dict[str, np.ndarray]:
    """The columns of a table of bounded size, by key; keys are packed bytes."""
    columns = table.toArrow()
    order = np.argsort(columns["key"].to_numpy())
    return {c: columns[c].to_numpy()[order].astype(np.uint64 if c == "key" else np.float64) for c in columns.column_names}


def continuation_counts(grams: DataFrame, order: int) -> DataFrame:
    """How many different bytes stand before each gram of ``order`` bytes, and the sums over grams of one context."""
    key = F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1))
    longer = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
    counts = grams.select(key.alias("key"), longer.alias("longer")).distinct().groupBy("key").agg(F.count("*").alias("n"))
    totals = counts.groupBy(F.shiftright("key", 8).alias("context")).agg(F.sum("n").alias("total"),
                                                                        F.count("*").alias("kinds"))
    return counts.join(totals, F.shiftright("key", 8) == F.col("context")).select("key", "n", "total", "kinds")


def fit_models(texts: DataFrame, labelled: DataFrame) -> TwoModels:
    """Count both models on ``labelled`` (text, toxic) and their backoff on all ``texts``; the labelled texts bound the size."""
    counts = stored(labelled.mapInArrow(_count_grams(True), "gram long, toxic int, n long")
                    .groupBy("gram").agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
                                         F.sum(F.col("n") * (1 - F.col("toxic"))).alias("ordinary")))
    everywhere = stored(texts.mapInArrow(_count_grams(False), "gram long").distinct())
    needed = counts.select(F.col("gram").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1)).alias("key")).distinct()
    middle = continuation_counts(everywhere, ORDER - 1).join(needed, "key", "left_semi")
    short = counts.select(F.col("gram").bitwiseAND(F.lit((1 << 8 * LOW_ORDER) - 1)).alias("key")).distinct()
    low = continuation_counts(everywhere, LOW_ORDER).join(short, "key", "left_semi")
    return TwoModels(*[sorted_columns(t) for t in (counts.withColumnRenamed("gram", "key"), middle, low)])


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = 5_000) -> DataFrame:
    """Score texts from 0 to 1 by how much likelier a toxic language model finds them than an ordinary one.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; null is no label). At most
    ``sample`` documents of each kind are learned from, and none of the third
    that is held out; a fifth of them sets how ratios become scores. The
    models' size is bounded by the sample, while the backoff counts cover all texts.

    Returns one row per input row: the id, ``held_out``, ``score`` and
    ``predicted`` (score of 0.7 or more). Texts without words score 0, and
    without labels of both kinds every text does. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(F.col(quoted(id_col)).cast("long").alias("id"), F.col(quoted(text_col)).alias("text"))
    chosen = stored(labelled_sample(labels, "toxic", 1, sample).withColumn("toxic", F.lit(1))
                    .union(labelled_sample(labels, "toxic", 0, sample).withColumn("toxic", F.lit(0))))
    known = stored(texts.join(F.broadcast(chosen), F.col("id") == F.col("doc_id")).select("id", "text", "toxic"))
    tuning = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    model = spark.sparkContext.broadcast(fit_models(texts, known.where(~tuning)))

    shape = "id long, " + ", ".join(f"{c} double" for c in EVIDENCE)
    tuned = known.where(tuning).mapInArrow(_evidence_rows(model), shape).join(F.broadcast(chosen), F.col("id") == F.col("doc_id"))
    tuned = tuned.orderBy("id").select(*EVIDENCE[:-1], "toxic").limit(2 * sample).toPandas().to_numpy(dtype=float)
    x, y = np.column_stack([tuned[:, :-1], np.ones(len(tuned))]), tuned[:, -1]
    weights = fit_logistic(x, y, ridge=1e-3) if len(np.unique(y)) == 2 else np.array([0.0] * x.shape[1])
    if not weights.any():
        weights[-1] = -40.0
    raw = sum(F.col(c) * float(w) for c, w in zip(EVIDENCE[:-1], weights)) + float(weights[-1])
    score = F.when(F.col("size") > 0, 1 / (1 + F.exp(-raw))).otherwise(0.0)
    return (texts.mapInArrow(_evidence_rows(model), shape)
            .select("id", (fold(F.col("id")) == 1).alias("held_out"), score.alias("score"))
            .select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def document_toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labelled ones."""
    return score_toxicity(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/labels.parquet"))
