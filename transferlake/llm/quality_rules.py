"""Quality rules whose cut-offs follow each language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import SPACE, bind, quoted, words_of
from transferlake.llm.storage import stored

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

# Measure: (least distance that its upper cut-off keeps from the upper quartile, the same for the lower one or None).
# The distances keep groups of nearly equal texts from rejecting harmless outliers.
MARGINS = {
    "mean_word_chars": (3.0, 3.0),
    "symbol_share": (0.05, None),
    "dup_line_share": (0.5, None),
    "repeat_share": (0.15, None),
}


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Words inside windows that the text holds twice or more, the first occurrence included."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - p,
                                                                                   F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

    def twice(ranked: Column) -> Column:
        same = F.filter(ranked, lambda x, k: (F.get(ranked, k - 1)["h"] == x["h"])
                        | (F.get(ranked, k + 1)["h"] == x["h"]))
        return bind(F.array_sort(F.transform(same, lambda x: x["at"])), covered)

    def count(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(bind(ranked, twice))

    def hashed(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - window)
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)]))
        return F.when(F.size(w) < window, F.lit(0)).otherwise(bind(hashes, count))

    return F.coalesce(bind(words, hashed), F.lit(0)).cast("long")


def text_measures(text: Column) -> dict[str, Column]:
    """Counts of one text: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.regexp_replace(x, SPACE + "+", "")) > 0)
    return {
        "n_words": F.size(words_of(text)).cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACE + "+", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words_of(text)),
    }


def group_limits(measured: DataFrame, groups: list[str], spread: float) -> DataFrame:
    """Cut-offs of each group from mergeable quantile sketches: quartiles moved out by ``spread`` quartile ranges."""
    sketches = measured.groupBy(*groups).agg(*[F.kll_sketch_agg_double(m).alias(m) for m in MARGINS])
    limits = []
    for m, (above, below) in MARGINS.items():
        low, high = (F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75))
        limits.append((high + F.greatest(F.lit(above), spread * (high - low))).alias(f"{m}_most"))
        if below is not None:
            limits.append((low - F.greatest(F.lit(below), spread * (high - low))).alias(f"{m}_least"))
    return sketches.select(*groups, *limits)


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  source_col: str = "source", spread: float = 3.0, min_words: int = 10,
                  max_repeat_percent: int = 20) -> DataFrame:
    """Measure texts and reject those far outside what their language and source usually hold.

    A text fails the base rule with under ``min_words`` words or over
    ``max_repeat_percent`` percent of its words in repeated windows. The others
    are kept if every measure lies within its group's cut-offs. Null languages
    and sources form groups like any other value.

    Returns one row per input row: the id, the measures, ``base_failed`` and
    ``kept``. Null and empty texts measure 0 and fail the base rule. Other
    columns of ``docs`` are ignored.
    """
    counts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(lang_col)).alias("lang"),
                         F.col(quoted(source_col)).alias("source"),
                         *[v.alias(k) for k, v in text_measures(F.col(quoted(text_col))).items()])
    share = {"mean_word_chars": ("word_chars", "n_words"), "symbol_share": ("n_symbols", "word_chars"),
             "dup_line_share": ("n_dup_lines", "n_lines"), "repeat_share": ("n_repeat_words", "n_words")}
    counts = stored(counts)
    measured = counts.select("*", *[F.try_divide(F.col(a).cast("double"), F.col(b)).alias(k)
                                    for k, (a, b) in share.items()])
    limits = stored(group_limits(measured, ["lang", "source"], spread))
    usual = F.lit(True)
    for m, (_, below) in MARGINS.items():
        usual &= F.coalesce(F.col(m) <= F.col(f"{m}_most"), F.lit(True))
        if below is not None:
            usual &= F.coalesce(F.col(m) >= F.col(f"{m}_least"), F.lit(True))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    same_group = (F.col("m.lang").eqNullSafe(F.col("g.lang")) & F.col("m.source").eqNullSafe(F.col("g.source")))
    return measured.alias("m").join(limits.alias("g"), same_group, "left").select(
        F.col("id").alias(id_col), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & usual).alias("kept"))


def document_quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is usual for its language and source."""
    return judge_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
