"""Repeated passages, repeated bytes and near duplicates against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.rows import frame, odd_texts, words
from transferlake.llm import near_duplicates, repeated_bytes, repeated_passages


def covered(starts: list[int], length: int, size: int) -> list[bool]:
    out = [False] * size
    for s in starts:
        out[s:s + length] = [True] * length
    return out


def test_passages_that_stand_earlier_are_cut(spark):
    texts = odd_texts()
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    seen = set()
    for k, text in enumerate(texts):
        w = words(text)
        again = []
        for i in range(len(w) - 19):
            window = tuple(w[i:i + 20])
            again += [i] if window in seen else []
            seen.add(window)
        gone = covered(again, 20, len(w))
        assert (got[k].n_words, got[k].n_removed) == (len(w), sum(gone))
        assert got[k].kept_text == " ".join(x for x, g in zip(w, gone) if not g)
    assert sum(r.n_removed for r in got.values()) > 300


@pytest.mark.parametrize("group_rows", [100_000, 2])
def test_byte_strings_held_twice_are_cut(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeated_bytes, "GROUP_ROWS", group_rows)  # 2 splits every group into parts
    texts = odd_texts()
    got = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(frame(spark, texts)).collect()}
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i:i + 200] for b in raw for i in range(len(b) - 199))
    for k, b in enumerate(raw):
        gone = covered([i for i in range(len(b) - 199) if counts[b[i:i + 200]] > 1], 200, len(b))
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        assert (got[k].n_bytes, got[k].n_removed, len(got[k].removed)) == (len(b), sum(gone), runs), k
        assert bytes(got[k].kept) == bytes(x for x, g in zip(b, gone) if not g)


def template_pages() -> list[str]:
    """Made-up pages of three templates, each with a few words of its own, around the least similarity of a link."""
    rng = random.Random(11)
    bases = [[f"t{b}w{k}" for k in range(n)] for b, n in enumerate((60, 90, 140))]
    pages = []
    for k in range(90):
        page = bases[k % 3][:rng.randint(50, 140)]
        for _ in range(rng.randint(0, 3)):
            page[rng.randrange(len(page))] = f"own{k}"
        pages.append(" ".join(page))
    return pages


@pytest.mark.parametrize("collection", [odd_texts, template_pages])
def test_near_duplicates_equal_all_pairs_compared(spark, collection):
    texts = collection()
    got = {r.doc_id: r for r in near_duplicates.group_near_duplicates(frame(spark, texts)).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for text in texts:
        w = words((text or "").translate(lower))
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    assert [(got[k].n_shingles, got[k].component_id) for k in range(len(texts))] == [(len(s), r) for s, r in zip(sets, root)]
    assert len(set(root)) < len(texts) - 3


def test_counts_of_a_very_long_text_are_whole():
    text = " ".join(map(str, range(2_300_000)))
    rows = near_duplicates._profile_rows(4, 85, np.zeros(1 << near_duplicates.FREQUENCY_BITS, dtype=np.int64))
    profile = next(rows(iter([pa.record_batch({"id": [1], "text": [text]})]))).to_pylist()[0]
    assert sum(profile["parts"]) == profile["n"] == 2_299_997


def test_a_chain_of_links_has_one_root(spark):
    chain = [(k, k + 1) for k in range(40, 80)] + [(5, 90), (90, 7), (7, 7)]
    got = {r["id"]: r["root"] for r in near_duplicates.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{k: 40 for k in range(40, 81)}, 5: 5, 7: 5, 90: 5}
