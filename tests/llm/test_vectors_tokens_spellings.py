"""Vector codes, token counts and spelling groups against plain versions on small made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import frame, odd_texts
from transferlake.llm import spelling_variants, token_counts, vector_codes


def plain_codes(vectors: list[tuple], n_parts: int, n_entries: int, rounds: int):
    """Each vector's entries and error, and the codebooks, by comparing everything with everything."""
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    width = len(whole[0][1]) // n_parts
    cut = lambda v: [tuple(v[k * width:(k + 1) * width]) for k in range(n_parts)]
    parts = [cut(v) for _, v in whole]
    books = [list(p) for p in zip(*[cut(v) for _, v in sorted(whole)[:n_entries]])]
    gap = lambda x, y: sum((a - b) ** 2 for a, b in zip(x, y))
    assign = lambda: [[min(range(len(b)), key=lambda k: (gap(x, b[k]), k)) for x, b in zip(row, books)] for row in parts]
    for _ in range(rounds):
        codes = assign()
        for at, book in enumerate(books):
            for k in range(len(book)):
                own = [row[at] for row, code in zip(parts, codes) if code[at] == k]
                if own:
                    book[k] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = assign()
    return {i: ("".join(f"{k:02x}" for k in code), sum(gap(x, b[k]) for x, b, k in zip(row, books, code)))
            for (i, _), row, code in zip(whole, parts, codes)}, books


def test_vector_codes_equal_plain_assignment(spark):
    rng = random.Random(2)
    sound = [(k, [rng.choice((-0.4, 0.1, 0.25, rng.uniform(-1, 1))) for _ in range(12)]) for k in range(300)]
    sound += [(400 + k, sound[7][1]) for k in range(40)]
    odd = [(900, None), (901, [0.1] * 11 + [None]), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, []), (905, [0.5] * 8), (906, [0.5] * 7)]
    rows = [(i, v, i % 3 or None, "x", "y") for i, v in sound + odd]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, code string, error string").repartition(5)
    codes, books = vector_codes.compress_vectors(df, n_parts=4, n_entries=9, rounds=2)
    got = {r.vec_id: r for r in codes.collect()}
    wanted, plain = plain_codes(sound, 4, 9, 2)
    assert {i: (r.code, r.error) for i, r in got.items()} == wanted
    assert books.tolist() == [[list(x) for x in book] for book in plain]
    for label in (None, 1, 2):
        own = [r for r in got.values() if r.label == label]
        assert {r.label_error for r in own} == {sum(r.error for r in own)}


def test_trie_shares_distances_across_blocks(monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 7)
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-3, 4, (400, 3)), rng.integers(-4, 5, (6, 3))
    leaves, leaf, best, error = vector_codes.nearest_entries(parts, entries)
    gaps = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (leaves[leaf] == parts).all() and len(leaves) == len(set(map(tuple, parts.tolist())))
    assert (best[leaf] == gaps.argmin(axis=1)).all() and (error[leaf] == gaps.min(axis=1)).all()


def test_vector_codes_of_huge_numbers_and_no_rows(spark):
    df = spark.createDataFrame([(1, [1e300, -1e300]), (1, [0.0, 0.0])], "vec_id long, embedding array<double>").selectExpr("*", "1 label")
    codes, _ = vector_codes.compress_vectors(df, n_parts=2, n_entries=1, rounds=0)
    assert sorted(r.error for r in codes.collect()) in ([0, 2 * vector_codes.LARGEST ** 2], [0, 2 * (vector_codes.LARGEST ** 2)])
    codes, books = vector_codes.compress_vectors(df.limit(0), n_parts=2)
    assert codes.count() == 0 and books.size == 0


@pytest.fixture(scope="module")
def model() -> bytes:
    return token_counts.read_model(model_path())


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def whole_count(model: bytes, text: str | None) -> int:
    return len(token_counts._processor(model)[0].encode(text or ""))


def test_chunks_give_the_tokens_of_the_whole_text(model):
    rng = random.Random(4)
    mixed = "".join(rng.choice(["the ", "na", " ", "\n", "日本", "▁", "é", "\x00", "ing", "<s>", "🙂", "aaaa", "0", "ction"]) for _ in range(3000))
    letters = "".join(rng.choice("etaoinshr") for _ in range(3000))
    texts = [mixed, letters, "a" * 2000, " " * 700 + "b" + " " * 900, "ab" * 900 + mixed, *[x for x in odd_texts() if x and len(x) > 60]]
    for text in texts:
        for chunk, overlap in ((40, 6), (64, 16), (500, 4)):
            assert token_counts.count_tokens(model, text, chunk, overlap) == whole_count(model, text)


def test_chunks_without_a_common_token_are_refused(model):
    ends = lambda part: token_counts.token_ends(model, part)
    assert token_counts.splice(ends, "the cat sat on the mat " * 20, 60, 20) == whole_count(model, "the cat sat on the mat " * 20)
    never = iter(range(1, 100))
    assert token_counts.splice(lambda part: np.array([len(part) * 1000 + next(never)]), "x" * 100, 40, 10) is None


def test_document_tokens(spark, model):
    texts = [*odd_texts(), odd_texts()[7] * 300]
    got = {r.doc_id: r for r in token_counts.count_document_tokens(frame(spark, texts), model_path(), limit=100, chunk=900, overlap=30).collect()}
    for k, text in enumerate(texts):
        n = whole_count(model, text)
        assert (got[k].n_bytes, got[k].n_tokens, got[k].over_limit) == (len((text or "").encode()), n, n > 100)
    assert token_counts.count_document_tokens(frame(spark, texts).limit(0), model_path()).count() == 0


def one_edit(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + 1:] == b[k + 1:] or a[k + 1:] == b[k:] or a[k:] == b[k + 1:]


def test_spelling_groups_equal_comparing_all_words(spark):
    rng = random.Random(6)
    words = Counter()
    for base in ["".join(rng.choice("abcdeéhiø") for _ in range(rng.randint(2, 9))) for _ in range(60)] + ["q" * 90, "ab" * 60]:
        for _ in range(12):
            at, kind = rng.randrange(len(base)), rng.randrange(4)
            letter = rng.choice("abcéz")
            words[[base, base[:at] + base[at + 1:], base[:at] + letter + base[at:], base[:at] + letter + base[at + 1:]][kind]] += rng.choice((1, 2, 30, 900))
    table = spark.createDataFrame([*words.items(), (None, 3), ("nocount", None)], "word string, n long").repartition(4)
    got = {r.word: r for r in spelling_variants.group_spellings(table).collect()}
    assert set(got) == set(words)
    form = {}
    for word, n in words.items():
        near = sorted((x for x in words if one_edit(word, x)), key=lambda x: (-words[x], x))
        form[word] = near[0] if near and words[near[0]] >= 10 * n else None
        assert (got[word].n, got[word].n_near, got[word].form) == (n, len(near), form[word])
        assert got[word].form_n == (words[form[word]] if form[word] else None)
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        assert got[word].root == root
    assert any(r.root != r.form and r.form for r in got.values()) and spelling_variants.group_spellings(table.limit(0)).count() == 0


def test_words_are_counted_with_planted_slips(spark):
    import re
    import zlib

    texts = [*odd_texts(), "ÉCOLES école-Écoles ABCDEFGHI abcdefghi", "gardenia hortense " * 40, "Gardenia"] * 5
    for slip in (0, 3):
        plain = Counter()
        for k, text in enumerate(texts):
            for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
                h = zlib.crc32(f"{k}:{word}".encode())
                if slip and h % slip == 0:
                    word = word[:h % len(word)] + word[h % len(word) + 1:]
                plain[word] += len(word) >= 5
        found = spelling_variants.count_words(frame(spark, texts), least=5, occurrences=3, slip_every=slip)
        assert {r.word: r.n for r in found.collect()} == {w: n for w, n in plain.items() if n > 2}
