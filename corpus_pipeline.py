"""Builds a training mix from a document collection, stage by stage.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of documents; the last returns the mix itself, in which a
document can stand more than once or in part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted, words_of
from transferlake.llm.decontamination import find_benchmark_items
from transferlake.llm.near_duplicates import group_near_duplicates
from transferlake.llm.quality_ranking import rank_quality
from transferlake.llm.site_lines import drop_site_boilerplate
from transferlake.llm.source_mix import mix_sources
from transferlake.llm.storage import stored


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ids aren't listed; a row without an id stays."""
    return docs.join(stored(ids.select("doc_id").distinct()), "doc_id", "left_anti").select(*map(quoted, docs.columns))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the pairwise quality ranking rejects, texts without words included."""
    scores = rank_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return without(docs, scores.where("predicted = 0"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the lines that a source repeats on over a tenth of its documents."""
    other = F.struct(*[F.col(quoted(c)) for c in docs.columns if c != "text"]).alias("row")
    cut = drop_site_boilerplate(docs.select("source", "text", other))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return cut.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of documents that share 80% of their five-word n-grams, keep the one of smallest id."""
    return without(docs, group_near_duplicates(docs, size=5, percent=80).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat a benchmark item."""
    return without(docs, find_benchmark_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take 1.5 times all words, the sources weighing 3, 1, 2 in turn.

    A row is one use of a document: ``use`` counts them from 0, and a text used
    in part has the words from ``first_word`` on. ``n_words`` is the number used.
    These replace columns of the same names.
    """
    mix = mix_sources(docs, weights=(3, 1, 2)).dropDuplicates(["doc_id"])
    whole = F.transform(F.sequence(F.lit(1), F.col("passes")),
                        lambda _: F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end")))
    uses = F.concat(F.when((F.col("passes") > 0) & (F.col("size") > 0), whole)
                    .otherwise(F.filter("pieces", lambda p: F.lit(False))), F.col("pieces"))
    taken = stored(mix.where("taken > 0").select(F.col("doc_id").alias("id"), "size", F.posexplode(uses).alias("use", "part")))
    length, row = F.col("part.end") - F.col("part.start"), F.col("row")
    piece = F.array_join(F.slice(words_of(row["text"]), (F.col("part.start") + 1).cast("int"), length.cast("int")), " ")
    text = F.when(length == F.col("size"), row["text"]).otherwise(piece)
    own = {"n_chars": F.length(text).cast("long"), "use": F.col("use"), "first_word": F.col("part.start"), "n_words": length}
    joined = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row")).join(taken, row["doc_id"].eqNullSafe(F.col("id")))
    return joined.select(*[(text if c == "text" else row.getField(c)).alias(c) for c in docs.columns if c not in own],
                         *[value.alias(c) for c, value in own.items()])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_per_group),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of all documents; every stage but the last is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
