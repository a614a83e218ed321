"""Rules, boilerplate, mixing, personal data and decontamination on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import frame, odd_texts, words
from transferlake.llm import decontamination, personal_data, quality_rules, site_lines, source_mix


def test_quality_measures_and_base_rule(spark):
    texts = [*odd_texts(), "a #1 $b\na #1 $b\n\n c", "w1 w2 w3 w4 w5 w6 w1 w2 w3 w4 w5 z9"]
    got = {r.doc_id: r for r in quality_rules.judge_quality(frame(spark, texts)).collect()}
    for k, text in enumerate(texts):
        w, text = words(text), text or ""
        counts = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
        repeat = len({j for i in range(len(w) - 4) if counts[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)})
        lines = [x for x in text.split("\n") if words(x)]
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), repeat)
        assert r.base_failed == (len(w) < 10 or 100 * repeat > 20 * len(w)) and not (r.base_failed and r.kept)


def test_quality_cutoffs_follow_the_group(spark):
    usual = [f"some plain words about day number {k} in the long year that went by" for k in range(40)]
    texts = [*usual, "#ab #cd #ef #gh #ij #kl #mn #op #qr #st #uv #wx"]
    docs = frame(spark, texts).selectExpr("doc_id", "text", "'en' lang", "'a' source")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs).collect()}
    assert all(kept[k] for k in range(40)) and not kept[40]
    marked = frame(spark, texts[40:] * 30).selectExpr("doc_id + 100 doc_id", "text", "'en' lang", "'tags' source")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs.union(marked)).collect()}
    assert not kept[40] and all(kept[k] for k in range(100, 130))


def test_site_boilerplate(spark):
    pages = [f"Menu\nown line {k}\n\nend {k}" for k in range(12)] + ["copied page\nonly copies"] * 9 + [None, "", "Menu"]
    docs = frame(spark, pages).selectExpr("*", "'x' n_lines").drop("source").selectExpr("*", "cast(null as string) source")
    got = {r.doc_id: r for r in site_lines.drop_site_boilerplate(docs).collect()}
    assert got[3].text == "own line 3\n\nend 3" and (got[3].n_lines, got[3].n_removed) == (4, 1)
    assert got[15].text == pages[15] and got[21].text is None and got[22].text == "" and got[23].text == ""
    assert got[3]["key"] == "k" and len(got) == len(pages)


def test_near_copies_of_a_page_keep_their_lines(spark):
    line = lambda page, k: " ".join(f"w{page}x{k}x{i}" for i in range(8))
    copies = [[line("base", k) if k != n % 10 else line(f"edit{n}", k) for k in range(10)] for n in range(20)]
    others = [[line(n, k) for k in range(4)] for n in range(40)]
    pages = ["\n".join(["Home | About us", *x]) for x in copies + others]
    docs = frame(spark, pages).withColumn("source", F.lit("site"))
    got = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(docs).collect()}
    assert got == {k: "\n".join(x) for k, x in enumerate(copies + others)}


def test_pages_that_are_mostly_menu_lose_it(spark):
    menu = [f"Menu entry {k}" for k in range(11)] + ["All rights to this site are reserved by its owners"]
    pages = ["\n".join([*menu, f"own sentence {k} about thing {k * 7} on this page"]) for k in range(200)]
    docs = frame(spark, pages).withColumn("source", F.lit("site"))
    got = {r.doc_id: (r.text, r.n_removed) for r in site_lines.drop_site_boilerplate(docs).collect()}
    assert got == {k: (p.split("\n")[-1], 12) for k, p in enumerate(pages)}


def test_mix_reaches_targets_and_repeats(spark):
    texts = [t for k, t in enumerate(odd_texts() * 3)]
    run = lambda: sorted(source_mix.mix_sources(frame(spark, texts), (3, 1, 2), block_words=4, shard_docs=30).collect())
    got = run()
    assert got == run() and len(got) == len(texts)
    taken, target = defaultdict(int), {}
    for r in got:
        assert r["size"] == len(words(texts[r.doc_id])) and 0 <= r.taken <= 2 * r["size"]
        assert r.taken == r.passes * r["size"] + sum(p.end - p.start for p in r.pieces)
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= 12 for s in target) and None in target


def test_highest_quotients_equal_one_seat_at_a_time():
    rng = np.random.default_rng(3)
    for _ in range(200):
        votes, most = rng.integers(1, 900, 5), rng.integers(0, 40, 5)
        seats, held = int(rng.integers(0, 60)), np.zeros(5, dtype=int)
        for _ in range(min(seats, int(most.sum()))):
            held[np.argmax(np.where(held < most, votes / (2 * held + 1), -1))] += 1
        found = source_mix.highest_quotients(votes, seats, most)
        assert found.sum() == held.sum() and (found <= most).all()
        if (most >= seats).all():
            assert (found == held).all()


def test_totals_are_shared_by_weight_up_to_each_limit(spark):
    rng = np.random.default_rng(6)
    cases = [(150.0, [3, 1], [40, 200]), (100.0, [1, 0], [30, 50]), (0.0, [1, 2], [5, 5]),
             (900.0, rng.integers(0, 9, 60).tolist(), rng.integers(0, 60, 60).tolist())]
    for total, weights, most in cases:
        want, full = np.zeros(len(most)), set()
        while True:
            left, free = total - sum(most[k] for k in full), [k for k in range(len(most)) if k not in full]
            want = np.array([float(most[k]) if k in full else left * weights[k] / max(1e-9, sum(weights[j] for j in free)) for k in range(len(most))])
            more = {k for k in free if want[k] > most[k] + 1e-9}
            if not more:
                break
            full |= more
        rows = spark.createDataFrame([(k, float(w), float(m)) for k, (w, m) in enumerate(zip(weights, most))], "k int, weight double, most double")
        got = {r.k: r.target for r in source_mix.share_out(rows, total).collect()}
        assert np.allclose([got[k] for k in range(len(most))], want)


def test_sources_are_numbered_in_order(spark):
    names = [None, "", *[f"host{k * 7919 % 5000}" for k in range(5000)], "é", "Z"]
    got = {r.source: r.place for r in source_mix.in_order(spark.createDataFrame([(n,) for n in names], "source string")).collect()}
    assert got == {n: k for k, n in enumerate(sorted(names, key=lambda n: (n is None, n or "")))}


PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def test_patterns_find_what_plain_expressions_find():
    # Made-up addresses and numbers.
    texts = ["a@b@c.de x.y@z.com.@q.r u@v.w@x.yz", "1.2.3.4.5.6.7.8 256.1.1.1 0010.0.0.255 1.2.3", "4111 1111-1111 1111 4111  1111",
             "+1 (555) 123-4567. ++49 30 1234567- +12", "é 10.0.0.1 é@é.de ö@a.b 5500-0000 0000 0004 7", "9" * 5000, "a." * 3000 + "@b"]
    for text in texts:
        expected = []
        for kind, (name, pattern) in enumerate(PATTERNS.items()):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                fits = {"email": True, "ip": name != "ip" or all(int(p) < 256 for p in m[0].split(".")),
                        "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15}
                expected += [(m.start(), kind, m.end())] if fits[name] else []
        assert personal_data.pattern_spans(text) == sorted(expected)


def test_field_carries_a_label_to_other_spellings(spark):
    # Made-up phone numbers; the second spelling has no plus sign, so no pattern finds it.
    texts = [f"call +4930{k:07d} today, again 4930{k:07d} or room {k}" for k in range(1000, 1060)]
    found = personal_data.find_personal_data(frame(spark, [*texts, None, ""])).collect()
    spans = {r.doc_id: r.spans for r in found}
    assert all([s.by_pattern for s in spans[k]][:1] == [True] for k in range(60)) and spans[60] == spans[61] == []
    for k, text in enumerate(texts):
        assert [(s.kind, text[s.start:s.end], s.by_pattern) for s in spans[k]] == [
            ("phone", f"+4930{k + 1000:07d}", True), ("phone", f"4930{k + 1000:07d}", False)]
    fields = personal_data.Fields(texts[:1], [personal_data.pattern_spans(texts[0])])
    width = fields.shapes.shape[1]
    weights = np.zeros((width + 2 * personal_data.LABELS, personal_data.LABELS))
    weights[0, 0] = 1.0
    weights[width + personal_data.LABELS:] = 6 * np.eye(personal_data.LABELS)
    chance = personal_data.marginals(fields, weights)
    assert chance[1].argmax() == 4 and chance[1, 4] > 0.9 and chance[2].argmax() == 0


def test_numbers_in_groups_are_found_by_their_other_spelling(spark):
    # Made-up phone, card and order numbers; no pattern finds a phone number without its plus sign or double spaces.
    texts = [f"order 77{k:04d}0{k:04d} for 351 91 {k} 678, call +35191{k}678, " + f"or 351 91 {k} 678 then " * 20 for k in range(300, 340)]
    texts += ["card 4111111111111111 or 4111  1111  1111  1111 in 2020", "order 35191999678 or 351 91 999 678"]
    found = personal_data.find_personal_data(frame(spark, texts)).collect()
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.by_pattern) for s in r.spans] for r in found}
    for k in range(40):
        other = ("phone", f"351 91 {k + 300} 678", False)
        assert spans[k] == [other, ("phone", f"+35191{k + 300}678", True), *[other] * 20]
    assert spans[40] == [("card", "4111111111111111", True), ("card", "4111  1111  1111  1111", False)] and spans[41] == []


def test_texts_without_digits_hold_no_personal_data(spark):
    found = personal_data.find_personal_data(frame(spark, ["no such word here", "", None])).collect()
    assert [r.spans for r in found] == [[], [], []]


def test_benchmark_items_are_found(spark):
    item = " ".join(f"word{k}" for k in range(40))
    edited = " ".join(f"word{k}" if k != 1 else "new" for k in range(40))
    texts = ["x y " + item.upper() + " z", item, edited, " ".join(item.split()[:20]), None, "", "tail " + " ".join(item.split()[:36]),
             " ".join(reversed(item.split()))]
    items = spark.createDataFrame([("q1", item, "e"), ("q2", None, "e"), ("q3", "too short", "e"), ("q4", "", "e")],
                                  "item_id string, text string, id string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_benchmark_items(frame(spark, texts), items).collect()}
    assert set(got) == {(0, "q1"), (1, "q1"), (2, "q1"), (6, "q1")}
    assert (got[0, "q1"].start_word, got[0, "q1"].n_words, got[0, "q1"].similarity) == (2, 40, 1.0)
    assert decontamination.find_benchmark_items(frame(spark, texts), items.limit(0)).count() == 0


def test_benchmark_search_equals_comparing_every_window(spark):
    rng = random.Random(11)
    say = lambda n: [rng.choice("red sun old map tea fox ice oak pen sky".split()) + str(rng.randrange(9)) for _ in range(n)]
    items = {"long": say(60), "short": say(9), "twice": say(12) * 2, "two": ["too", "short"], "one": ["sole"], "none": []}
    texts = [say(30) + items["long"] + say(20), items["long"][:50], say(5) + items["short"], items["short"][:7], items["twice"][:14],
             items["twice"] + items["twice"], "it was Too short".split(), ["ends", "too"], ["short", "start"], ["sole"] * 3, []]
    for edits in (1, 2, 3, 9):
        copy = say(6) + items["long"] + say(6)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = "edited"
        texts.append(copy)

    def shingles(words):
        width = min(5, len(words))
        return Counter(tuple(w.lower() for w in words[k:k + width]) for k in range(len(words) - width + 1))

    want = {}
    for (doc, text), (name, item) in product(enumerate(texts), items.items()):
        for start in range(len(text) if item else 0):
            window = text[start:start + len(item)]
            a, b = shingles(window), shingles(item)
            share = (a & b).total() / (a | b).total()
            if share >= 0.8:
                want[doc, name] = max(share, want.get((doc, name), 0))
    table = spark.createDataFrame([(name, " ".join(words)) for name, words in items.items()], "item_id string, text string")
    found = decontamination.find_benchmark_items(frame(spark, [" ".join(t) for t in texts]), table).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(want)
    assert {(6, "two"), (9, "one"), (0, "long"), (2, "short")} <= set(want)
