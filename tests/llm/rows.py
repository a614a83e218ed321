"""Small made-up collections for the text operators, and plain versions of what they compute."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "key string, id string, n_removed string, spans string, shard string, row string")


def words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def odd_texts() -> list[str | None]:
    """Nulls, empty and long texts, ties, copies, near copies, shared passages and repetitive texts."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("ka", "Lo", "mü", "né", "so") for b in ("ra", "ti", "ver", "Zu", "x.")]
    say = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    passage, base = say(45), say(120).split(" ")
    near = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in (0, 60, 119)]
    return [None, "", " \n\t ", "one", "one two three", "One two three", say(30), passage, f"{say(12)} {passage} {say(9)}",
            f"{say(9)}\n{passage}", " ".join(base), " ".join(base), *near, "na " * 150, "na\n" * 80, say(4000),
            f"x y {say(25)}", passage[:200], passage[:199], "\x00 a\x1fb " * 30]


def frame(spark, texts, first_id: int = 0):
    """Documents of two sources, with extra columns whose names operators use inside."""
    rows = [(first_id + k, t, "en" if k % 3 else None, ("a", "b", None)[k % 3], len(t or ""), "k", "i", "r", "s", "h", "w")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
