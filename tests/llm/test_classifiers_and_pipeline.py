"""Classifiers on held-out labels, empty tables, and the pipeline's stages."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import frame, odd_texts
from transferlake.llm import (decontamination, near_duplicates, personal_data, quality_ranking, quality_rules,
                              repeated_bytes, repeated_passages, site_lines, source_mix, toxicity)


def held_out_accuracy(rows, truth: dict[int, int]) -> float:
    known = [r for r in rows if r.held_out and truth.get(r.doc_id) is not None]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and 0 <= r.score <= 1 for r in rows)
    return sum(r.predicted == truth[r.doc_id] for r in known) / len(known)


@pytest.mark.parametrize("run, label, least", [(quality_ranking.document_quality_scores, "quality", 0.97),
                                               (toxicity.document_toxicity_scores, "toxic", 0.9)])
def test_held_out_accuracy(spark, mid_dir, run, label, least):
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect()}
    assert held_out_accuracy(run(spark, mid_dir).collect(), truth) >= least


def test_classifiers_without_usable_labels(spark):
    docs = frame(spark, odd_texts())
    labels = spark.createDataFrame([(1, None, None), (2, 1, 0)], "doc_id long, quality int, toxic int")
    quality = {r.doc_id: r for r in quality_ranking.rank_quality(docs, labels).collect()}
    toxic = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert len(quality) == len(toxic) == len(odd_texts())
    assert quality[0].score == quality[1].score == 0 and quality[6].score == 0.5
    assert all(r.score < 1e-9 for r in toxic.values())


def test_empty_tables(spark):
    docs = frame(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    results = [repeated_passages.remove_repeated_passages(docs), repeated_bytes.remove_repeated_bytes(docs),
               near_duplicates.group_near_duplicates(docs), personal_data.find_personal_data(docs),
               decontamination.find_benchmark_items(docs, items), quality_ranking.rank_quality(docs, labels),
               toxicity.score_toxicity(docs, labels), site_lines.drop_site_boilerplate(docs),
               quality_rules.judge_quality(docs), source_mix.mix_sources(docs, (1,))]
    assert [r.count() for r in results] == [0] * 10


def test_pipeline_stages_take_effect(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, mid_dir))
        assert docs.columns == columns
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0.7 * sizes[0]
    for limits in ({}, {"size": 5, "percent": 80}):
        groups = near_duplicates.group_near_duplicates(docs, **limits)
        assert groups.where("component_id <> doc_id").count() == 0
    mix = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert mix.where("size(filter(split(text, '[\\\\x20\\\\x09-\\\\x0D]+'), x -> x <> '')) <> n_words").count() == 0
    assert mix.groupBy("doc_id").count().where("count > 3").count() == 0


def test_pipeline_drops_a_copy_with_a_fifth_more_text(spark):
    base = " ".join(f"word{k}" for k in range(100))
    longer = [base + "".join(f" new{n}x{k}" for k in range(n)) for n in (22, 40)]
    kept = corpus_pipeline.keep_one_per_group(spark, frame(spark, [base, *longer]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_pipeline_stages_take_odd_rows_and_clashing_columns(spark, mid_dir):
    """Nulls, repeated rows and extra columns pass every stage; an empty table stays empty."""
    names = ["size", "part", "passes", "pieces", "use", "n_lines", "lines", "site", "component_id", "a.b"]
    docs = frame(spark, odd_texts())
    docs = docs.union(docs.limit(8)).union(frame(spark, [odd_texts()[6]] * 2).selectExpr("cast(null as long) doc_id", *docs.columns[1:]))
    docs = docs.select("*", *[F.lit(n).alias(n) for n in names if n not in docs.columns])
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            done = corpus_pipeline.stored(stage(spark, rows, mid_dir))
            assert set(rows.columns) <= set(done.columns)
            for name in ("size", "part", "n_lines", "n_removed", "id", "a.b"):
                assert {r[0] for r in done.select(f"`{name}`").distinct().collect()} <= {r[0] for r in rows.select(f"`{name}`").distinct().collect()}


def test_toxicity_ratios_equal_plain_counting(spark):
    # Made-up words; the first two texts count as toxic.
    known = ["zarg blik zarg", "You zarg fool", "you kind fool", "kind words here", "blue sky here"]
    others = ["zargon sky", "blik", None, "", "words you zarg never saw here", "kind kind kind"]
    order, low, discount = toxicity.ORDER, toxicity.LOW_ORDER, toxicity.DISCOUNT

    def grams(word):
        padded = "\0" * (order - 2) + f" {word} "
        return [padded[k:k + order] for k in range(len(word) + 1)]

    counts = [Counter(g for t in part for w in t.lower().split() for g in grams(w)) for part in (known[:2], known[2:])]
    everywhere = {g for t in known + others for w in (t or "").lower().split() for g in grams(w)}

    def shared(gram, size):
        if not size:
            return 1 / 256
        before = lambda end: len({g[-size - 1:] for g in everywhere if g.endswith(end)})
        rivals = {g[-size:]: 0 for g in everywhere if g[-size:-1] == gram[-size:-1]}
        total = sum(before(r) for r in rivals)
        below = shared(gram, low if size == order - 1 else 0)
        return (max(before(gram[-size:]) - discount, 0) + discount * len(rivals) * below) / total

    def chance(gram, seen):
        rivals = {g: n for g, n in seen.items() if g[:-1] == gram[:-1]}
        total = sum(rivals.values())
        below = shared(gram, order - 1)
        return (max(seen[gram] - discount, 0) + discount * len(rivals) * below) / total if total else below

    ratio = lambda word: sum(math.log(chance(g, counts[0]) / chance(g, counts[1])) for g in grams(word))
    labelled = spark.createDataFrame([(t, int(k < 2)) for k, t in enumerate(known)], "text string, toxic int")
    model = toxicity.fit_models(spark.createDataFrame([(t,) for t in known + others], "text string"), labelled)
    for text, (window, whole, size) in zip(known + others, model.evidence(pa.array(known + others))):
        each = [ratio(w) for w in (text or "").lower().split()]
        width = toxicity.WINDOW
        assert size == len(each)
        assert window == pytest.approx(max((sum(each[k:k + width]) / width for k in range(len(each))), default=0))
        assert whole == pytest.approx(sum(each) / max(1, len(each)))
