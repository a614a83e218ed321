"""Grouping of words that differ by one letter around their commonest spelling.

Letters are reduced to a few symbols. Words one edit apart have reduced forms
that are equal or one edit apart, so each reduced word's neighbourhood is
generated and joined with the reduced vocabulary, and the words behind a match
are compared letter by letter. Each neighbouring pair is generated from one of
its ends: a longer word lists its deletions, and of two equally long words the
one with the lower symbol lists the replacement.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.llm.hashing import BASE, BASE_INVERSE, U64, mix, powers
from transferlake.llm.storage import stored
from transferlake.session import ship_library

LETTERS = "a-zÀ-ÿ"  # after A to Z are lower-cased
SYMBOLS = 8
HELD_WORDS = 200_000  # distinct words a task counts before it passes them on
NAMED = 64  # longer words travel under a digest
ROWS = 1 << 18


def _count_rows(least: int, slip_every: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, found = re.compile(f"[{LETTERS}]{{{least},}}"), Counter()
        rows = lambda: pa.record_batch({"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())})
        for batch in batches:
            for row, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                own = Counter(runs.findall((text or "").encode().lower().decode()))  # bytes.lower() changes A to Z alone
                if slip_every:
                    start = zlib.crc32(f"{'' if row is None else row}:".encode())
                    for word in list(own):
                        h = zlib.crc32(word.encode(), start)
                        if h % slip_every == 0:
                            at, n = h % len(word), own.pop(word)
                            if len(word) > least:
                                found[word[:at] + word[at + 1:]] += n
                found.update(own)
                if len(found) > HELD_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    return run


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 7, occurrences: int = 2,
                slip_every: int = 0) -> DataFrame:
    """(word, n): runs of letters of at least ``least`` letters that occur often enough, with A to Z lower-cased.

    With ``slip_every``, one in so many words of each text first loses a letter,
    both chosen by a hash of id and word, which plants misspellings to find.
    """
    ship_library(docs.sparkSession)
    return (docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
            .mapInArrow(_count_rows(least, slip_every), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= occurrences))


def _reduced_rows(neighbours: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(key, name, n, same): the hash of each reduced word, or those of its neighbours and its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            sizes = np.array([len(w) for w in words], dtype=np.int64)
            firsts = np.cumsum(sizes) - sizes
            symbols = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(U64) % U64(SYMBOLS)
            owner = np.repeat(np.arange(len(words)), sizes)
            power = powers(BASE, int(sizes.max(initial=1)))[np.arange(len(symbols)) - firsts[owner]]
            sums = np.concatenate([np.zeros(1, U64), np.cumsum((symbols + U64(1)) * power, dtype=U64)])
            whole = sums[firsts + sizes] - sums[firsts]
            names, counts = batch.column("name"), batch.column("n")

            def rows(keys: np.ndarray, owners: np.ndarray, same: bool) -> Iterator[pa.RecordBatch]:
                for k in range(0, len(keys), ROWS):
                    own = pa.array(owners[k:k + ROWS])
                    yield pa.record_batch({"key": mix(keys[k:k + ROWS]).view(np.int64), "name": names.take(own),
                                           "n": counts.take(own), "same": np.full(len(own), same)})

            yield from rows(whole, np.arange(len(words)), True)
            if not neighbours:
                continue
            # Deleting any letter of a run of one symbol gives the same reduced word.
            begins = np.ones(len(symbols), dtype=bool)
            begins[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
            at = np.flatnonzero(begins)
            before, after = sums[at] - sums[firsts[owner[at]]], sums[(firsts + sizes)[owner[at]]] - sums[at + 1]
            yield from rows(before + after * U64(BASE_INVERSE), owner[at], False)
            for step in range(1, SYMBOLS):
                at = np.flatnonzero(symbols + U64(step) < SYMBOLS)
                yield from rows(whole[owner[at]] + U64(step) * power[at], owner[at], False)

    return run


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of words exactly one insertion, deletion or replacement apart, both ways."""
    named = stored(words.select("word", "n", F.when(F.length("word") <= NAMED, F.col("word"))
                                .otherwise(F.concat(F.lit("#"), F.sha2("word", 256))).alias("name")))
    kinds = "key long, name string, n long, same boolean"
    a = named.mapInArrow(_reduced_rows(True), kinds).toDF("key", "a", "n_a", "same")
    b = named.mapInArrow(_reduced_rows(False), kinds).drop("same").toDF("key", "b", "n_b")
    matches = a.join(b, "key").where(~F.col("same") | (F.col("a") < F.col("b")))
    full = named.where(F.col("name").startswith("#"))
    close = F.levenshtein("a", "b", 1) == 1
    is_long = F.col("a").startswith("#") | F.col("b").startswith("#")
    pairs = stored(matches.where(is_long | close).select("a", "n_a", "b", "n_b"))
    long = pairs.where(is_long)
    for side in "ab":
        own = full.select(F.col("name").alias(side), F.col("word").alias("long"))
        long = long.join(own, side, "left").withColumn(side, F.coalesce("long", side)).drop("long")
    pairs = pairs.where(~is_long).union(long.where(close).select("a", "n_a", "b", "n_b"))
    ways = F.array(*[F.struct(F.col(x).alias("word"), F.col(f"n_{x}").alias("n"), F.col(y).alias("near"), F.col(f"n_{y}").alias("near_n"))
                     for x, y in ("ab", "ba")])
    return pairs.select(F.inline(ways))


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Point every word to the commoner spelling that it is likely a slip of.

    ``words`` has distinct words and their counts (word, n). A word's ``form`` is
    its commonest near word, the first in code-point order among equals, if
    that is at least ``times`` as common; its ``root`` is the last word that
    forms lead to.

    Returns one row per word: word, n, ``form``, ``form_n``, ``root`` and
    ``n_near``, the number of near words. A word without a form is its own root.
    Rows with a null word or count are left out; an empty table gives no rows.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    ship_library(words.sparkSession)
    words = stored(words.where("word is not null and n is not null").select("word", "n"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form_n = -F.col("best.less")
    fits = form_n >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(fits, F.col("best.near")).alias("form"), F.when(fits, form_n).alias("form_n")))
    # Counts grow at every step, so paths are short and end; each turn doubles how far a word sees.
    paths = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        paths = stored(paths.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if paths.where("moved").isEmpty():
            break
        paths = paths.drop("moved")
    return (found.join(paths.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def document_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling groups of all documents' words, with one slip planted in every 31 words of a text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return group_spellings(count_words(docs, slip_every=31))
