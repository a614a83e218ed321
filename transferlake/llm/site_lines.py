"""Removal of lines that a web site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import SPACE, bind, quoted, words_of
from transferlake.llm.storage import stored


SKETCH = 32  # runs of words kept of each page
ALIKE = 0.75  # share of them that near copies have in common at least
TEMPLATE = 0.5  # lines on more of a site's pages than this tell nothing about a page
PAGE = 1 << 30  # one page, in the whole-number shares that near copies of it get


def line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda x: F.xxhash64(x))


def page_sketch(site: Column, lines: Column) -> Column:
    """The smallest hashes among the runs of four words within a page's lines; near copies share most of them."""
    runs = lambda line: bind(words_of(line), lambda words: F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 3, F.lit(0))),
        lambda x, i: F.xxhash64(site, x, *[F.get(words, i + k) for k in (1, 2, 3)])))
    return F.slice(F.sort_array(F.array_distinct(F.flatten(F.transform(lines, runs)))), 1, SKETCH)


def near_copies(pages: DataFrame) -> DataFrame:
    """(page, copies): how many pages share ``ALIKE`` of a page's sketch, for pages with near copies."""
    tokens = pages.select("page", F.ceil(ALIKE * F.size("sketch")).cast("int").alias("enough"), F.explode("sketch").alias("token"))
    shared = stored(tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1"))
    return (tokens.join(shared, "token").groupBy("page", "enough").agg(F.sort_array(F.collect_list("n"), asc=False).alias("counts"))
            .where(F.size("counts") >= F.col("enough"))
            .select("page", F.get("counts", F.col("enough") - 1).alias("copies")))


def frequent_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """(site, lines): hashes of the lines on more than ``ratio`` of a site's pages, each page counted by its share."""
    totals = pages.groupBy("site").agg(F.sum("share").alias("total"))
    counts = (pages.select("site", "share", F.explode("lines").alias("line"))
              .groupBy("site", "line").agg(F.sum("share").alias("pages"))
              .where(F.col("pages") >= min_pages * PAGE))
    return (counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
            .where(F.col("pages") > ratio * F.col("total"))
            .groupBy("c.site").agg(F.collect_list("line").alias("lines")))


def boilerplate_lines(docs: DataFrame, site_col: str, text_col: str, ratio: float, min_pages: int) -> DataFrame:
    """(site, lines): hashes of the lines found on more than ``ratio`` of a site's pages."""
    texts = docs.select(F.col(quoted(site_col)).alias("site"), F.col(quoted(text_col)).alias("text")).where("text is not null")
    page, lines = F.xxhash64("site", "text").alias("page"), F.split("text", "\n")
    pages = stored(texts.select(page, "site", F.array_distinct(line_hashes(lines)).alias("lines"))
                   .dropDuplicates(["page"]))
    template = stored(frequent_lines(pages.withColumn("share", F.lit(PAGE)), TEMPLATE, min_pages).toDF("template_site", "template"))
    # Pages are told apart by what the site's template leaves of them.
    own = F.when(F.col("template").isNull(), lines).otherwise(F.filter(lines, lambda x: ~F.array_contains("template", F.xxhash64(x))))
    sketches = stored(texts.join(template, F.col("site").eqNullSafe(F.col("template_site")), "left")
                      .select(page, page_sketch(F.col("site"), own).alias("sketch")).dropDuplicates(["page"]))
    shares = stored(pages.join(near_copies(sketches), "page", "left").select(
        "site", "lines", F.coalesce(F.floor(PAGE / F.col("copies")), F.lit(PAGE)).cast("long").alias("share")))
    return frequent_lines(shares, ratio, min_pages)


def drop_site_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                          ratio: float = 0.1, min_pages: int = 5) -> DataFrame:
    """Drop the lines found on more than ``ratio`` of their site's pages.

    A site is what ``site_col`` names; rows where it is null form one site.
    Copies and near copies of a page count as about one page together, so that
    a page delivered many times, also with small edits, doesn't turn its own
    content into boilerplate. A line must be on ``min_pages`` pages at least.
    Blank lines always stay.

    Returns the rows of ``docs`` with the remaining lines in ``text_col``, and
    ``n_lines`` and ``n_removed``, which replace columns of those names. A
    null text stays null and has no lines; a text may become empty.
    """
    found = stored(boilerplate_lines(docs, site_col, text_col, ratio, min_pages))
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"))
    joined = rows.join(found, F.col("row").getField(site_col).eqNullSafe(F.col("site")), "left")
    text = F.col("row").getField(text_col)
    blank = r"^" + SPACE + r"*$"
    lines = F.split(text, "\n")
    kept = F.when(F.col("lines").isNull(), lines).otherwise(F.filter(
        lines, lambda x: ~F.array_contains("lines", F.xxhash64(x)) | x.rlike(blank)))
    done = joined.select("row", F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("all"), kept.alias("kept"))
    own = {"n_lines": F.when(text.isNull(), 0).otherwise(F.col("all")).cast("long"),
           "n_removed": F.when(text.isNull(), 0).otherwise(F.col("all") - F.size("kept")).cast("long")}
    columns = [(F.array_join("kept", "\n") if c == text_col else F.col("row").getField(c)).alias(c)
               for c in docs.columns if c not in own]
    return done.select(*columns, *[v.alias(k) for k, v in own.items()])


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a tenth of its pages."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_site_boilerplate(docs).select("doc_id", "source", "n_lines", "n_removed", "text")
