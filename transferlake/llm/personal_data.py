"""Detection of personal data by patterns and a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers. The
random field then labels the other words that hold digits or an @: its
factors tie a word to its shape, to the candidate next to it, and to distant
words of the same characters, so that a number found in one spelling is also
found where the patterns miss it. A number written in several groups counts as
one word. The field is trained on what the patterns find; other spellings of a
found number are left out there, as the patterns say nothing about them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.session import ship_library

KINDS = ("email", "ip", "card", "phone")
LABELS = len(KINDS) + 1  # 0 is no personal data

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPACE = re.compile(r"[\x20\x09-\x0D]")
SPACES = re.compile(r"[\x20\x09-\x0D]+")
SIGNS = re.compile(r"[0-9@]")
PLAIN = re.compile(r"[^0-9A-Za-z@]+")
EDGE = "\"'()[]{}<>.,;:!?|*#$%&"

MIN_LINKED = 7  # shorter words recur by chance
SURE = 0.9
SAME = 12.0  # pull of equal characters towards equal labels, before training
SETTLED = 1e-3
MOST_ROUNDS = 1000  # for messages that swing for ever


def luhn(digits: str) -> bool:
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything the patterns find, by start and kind."""
    found, end = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append((start, 0, m.end()))
            end = m.end()
    ip_end = card_end = 0
    for run in DIGITS.finditer(text):
        start = run.start()
        if start >= ip_end and (m := IP.match(text, start)):
            ip_end = m.end()
            if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                found.append((start, 1, ip_end))
        if start >= card_end and (m := CARD.match(text, start)):
            card_end = m.end()
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((start, 2, card_end))
    for m in PHONE.finditer(text):
        if 9 <= sum(map(len, DIGITS.findall(m[0]))) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def candidate_words(text: str) -> list[tuple[int, int]]:
    """Words that hold a digit or an @."""
    out, end = [], 0
    for m in SIGNS.finditer(text):
        if m.start() < end:
            continue
        start = max(end, *(text.rfind(c, end, m.start()) + 1 for c in " \t\n\x0b\x0c\r"))
        stop = SPACE.search(text, m.start())
        end = stop.start() if stop else len(text)
        out.append((start, end))
    return out


def shape(word: str) -> list[float]:
    """What a word looks like, apart from its exact characters."""
    digits = sum(map(len, DIGITS.findall(word)))
    size = np.searchsorted([1, 4, 9, 12, 20], digits, side="right")
    return [1.0, "@" in word, "." in word.rpartition("@")[2] and "@" in word, word.count(".") == 3, word[:1] == "+",
            digits < 0.5 * len(word), *(size == k for k in range(6))]


def plain(word: str) -> str:
    """The letters, digits and @ of a word, which its other spellings share."""
    return PLAIN.sub("", word).lower()


def whole_words(text: str, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int, str]]:
    """(start, end, label, characters) of the candidate words.

    The words of one pattern's find are joined, and so are neighbouring words
    that together have the characters of a card or phone number found elsewhere.
    """
    finds = []
    for span in found:
        if not finds or span[0] >= finds[-1][2]:
            finds.append(span)
    numbers = {plain(text[s:e]) for s, kind, e in finds if kind > 1}
    longest = max(map(len, numbers), default=0)
    words, out, i, k = candidate_words(text), [], 0, 0
    while i < len(words):
        start, first = words[i][0], k
        while k < len(finds) and finds[k][0] < words[i][1]:
            s, kind, e = finds[k]
            while i + 1 < len(words) and words[i + 1][0] < e:
                i += 1
            out.append((start, words[i][1], kind + 1, plain(text[s:e])))
            k += 1
        if k == first:
            limit = finds[k][0] if k < len(finds) else len(text)
            characters, last = plain(text[start:words[i][1]]), i
            joined = characters
            while (joined not in numbers and len(joined) < longest and last + 1 < len(words) and words[last + 1][1] <= limit
                   and SPACES.fullmatch(text, words[last][1], words[last + 1][0])):
                last += 1
                joined += plain(text[slice(*words[last])])
            if joined in numbers:
                characters, i = joined, last
            out.append((start, words[i][1], 0, characters))
        i += 1
    return out


class Fields:
    """The random fields of several documents: nodes, their pattern labels, and both kinds of edges.

    ``open`` marks the words that no pattern finds though they have the characters of a find.
    """

    def __init__(self, texts: list[str], spans: list[list[tuple[int, int, int]]]):
        self.place, shapes, labels, near, far, unsure = [], [], [], [], [], []
        for d, (text, found) in enumerate(zip(texts, spans)):
            alike, before = {}, -2
            for start, end, label, characters in whole_words(text, found):
                node = len(self.place)
                labels.append(label)
                left = start + len(text[start:end]) - len(text[start:end].lstrip(EDGE))
                right = max(left, end - len(text[start:end]) + len(text[start:end].rstrip(EDGE)))
                self.place.append((d, left, right))
                shapes.append(shape(text[left:right]))
                if start - before == 1:
                    near.append((node - 1, node))
                if len(characters) >= MIN_LINKED:
                    alike.setdefault(characters, ([], []))[label > 0].append(node)
                before = end
            for others, finds in alike.values():
                # Each other spelling is tied to a find itself, so that distance doesn't weaken the tie.
                far += zip(finds, finds[1:])
                far += [(finds[0], node) for node in others] if finds else zip(others, others[1:])
                unsure += others if finds else []
        self.shapes = np.array(shapes, dtype=float).reshape(-1, len(shape("")))
        self.labels = np.array(labels, dtype=np.int64)
        self.open = np.zeros(len(labels), dtype=bool)
        self.open[unsure] = True
        self.edges = [np.array(e, dtype=np.int64).reshape(-1, 2) for e in (near, far)]

    def examples(self) -> tuple[np.ndarray, np.ndarray]:
        """Shape, and neighbours of each edge kind and label, of the words whose label is known; and these labels."""
        out = np.zeros((len(self.labels), 2, LABELS))
        for kind, e in enumerate(self.edges):
            e = e[~self.open[e].any(1)]
            for a, b in ((0, 1), (1, 0)):
                np.add.at(out, (e[:, a], kind, self.labels[e[:, b]]), 1)
        return np.concatenate([self.shapes, out.reshape(-1, 2 * LABELS)], axis=1)[~self.open], self.labels[~self.open]


def fit_field(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Factor weights that maximise the pseudo-likelihood: each label given its word's shape and its neighbours' labels.

    They start from, and are drawn to, equal labels for equal characters: the
    patterns find few numbers twice, too few to learn that tie from alone.
    """
    start, velocity = np.zeros((x.shape[1], LABELS)), 0.0
    start[-LABELS:] = SAME * np.eye(LABELS)
    w = start.copy()
    truth = np.eye(LABELS)[y]
    for _ in range(steps):
        z = x @ w
        p = np.exp(z - z.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        velocity = 0.9 * velocity - 0.2 * (x.T @ (p - truth) / max(1, len(y)) + ridge * (w - start))
        w += velocity
    return w


def marginals(fields: Fields, weights: np.ndarray) -> np.ndarray:
    """Label chances of all nodes by loopy belief propagation; what the patterns found stays fixed."""
    shapes = fields.shapes.shape[1]
    own = fields.shapes @ weights[:shapes]
    known = fields.labels > 0
    own[known] = -1e9  # beyond what any number of messages adds up to
    own[known, fields.labels[known]] = 0.0
    ties = weights[shapes:].reshape(2, LABELS, LABELS)
    sources, targets, factors = [], [], []
    for kind, e in enumerate(fields.edges):
        both = (ties[kind] + ties[kind].T) / 2
        for a, b in ((0, 1), (1, 0)):
            sources.append(e[:, a])
            targets.append(e[:, b])
            factors.append(np.broadcast_to(np.exp(both), (len(e), LABELS, LABELS)))
    source, target, factor = np.concatenate(sources), np.concatenate(targets), np.concatenate(factors)
    sizes = [len(e) for e in fields.edges]
    back = np.concatenate([np.arange(sizes[0]) + sizes[0], np.arange(sizes[0]),
                           2 * sizes[0] + np.arange(sizes[1]) + sizes[1], 2 * sizes[0] + np.arange(sizes[1])])
    messages = np.zeros((len(source), LABELS))
    belief = own
    for _ in range(MOST_ROUNDS if len(source) else 0):
        out = belief[source] - messages[back]
        out = np.exp(out - out.max(1, keepdims=True))
        sent = np.log(np.einsum("es,est->et", out, factor) + 1e-30)
        change = 0.5 * (sent - sent.max(1, keepdims=True) - messages)
        messages = messages + change
        belief = own.copy()
        np.add.at(belief, target, messages)
        if np.abs(change).max() < SETTLED:
            break
    chance = np.exp(belief - belief.max(1, keepdims=True)) if len(belief) else belief
    return chance / chance.sum(1, keepdims=True) if len(belief) else chance


def _texts(batch: pa.RecordBatch, size: int = 500) -> Iterator[tuple[int, list[str]]]:
    for first in range(0, batch.num_rows, size):
        yield first, [t or "" for t in batch.column("text").slice(first, size).to_pylist()]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in _texts(batch):
            fields = Fields(texts, [pattern_spans(t) for t in texts])
            x, labels = fields.examples()
            if len(labels):
                yield pa.record_batch({"x": pa.array(list(x), pa.list_(pa.float64())), "label": labels})


def _span_rows(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _texts(batch):
                base = [pattern_spans(t) for t in texts]
                fields = Fields(texts, base)
                chance = marginals(fields, weights)
                more: dict[int, list] = {}
                for node in np.flatnonzero((fields.labels == 0) & (chance[:, 1:].max(1, initial=0) >= SURE)):
                    d, start, end = fields.place[node]
                    if end > start:
                        more.setdefault(d, []).append((start, int(chance[node].argmax()) - 1, end))
                rows = [[{"kind": KINDS[k], "start": s, "end": e, "by_pattern": known}
                         for s, k, e, known in sorted([(*x, True) for x in found] + [(*x, False) for x in more.get(d, [])])]
                        for d, found in enumerate(base)]
                shape_ = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                             ("by_pattern", pa.bool_())]))
                yield pa.record_batch({"id": batch.column("id").slice(first, len(texts)), "spans": pa.array(rows, shape_)})

    return run


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_docs: int = 20_000,
                       sample_words: int = 100_000) -> DataFrame:
    """Find e-mail addresses, IP addresses, card numbers and phone numbers.

    Returns one row per input row: the id and ``spans``, an array of kind,
    start and end (code points, end exclusive) and whether a pattern found it,
    by start and kind. Null and empty texts have none. The random field learns
    from at most ``sample_words`` candidate words of ``sample_docs`` documents.
    Other columns of ``docs`` are ignored.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(quoted(id_col)).alias("id"), F.col(quoted(text_col)).alias("text"))
    chosen = texts.select(F.col("id").alias("chosen")).distinct().orderBy(F.xxhash64("chosen"), "chosen").limit(sample_docs)
    rows = (texts.join(F.broadcast(chosen), F.col("id") == F.col("chosen")).select("text")
            .mapInArrow(_training_rows, "x array<double>, label long")
            .orderBy(F.xxhash64("x", "label"), "x", "label").limit(sample_words).toPandas())
    width = len(shape("")) + 2 * LABELS
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, width)
    weights = fit_field(x, rows["label"].to_numpy(dtype=np.int64))
    return texts.mapInArrow(
        _span_rows(weights), "id " + docs.schema[id_col].dataType.simpleString()
        + ", spans array<struct<kind:string,start:int,end:int,by_pattern:boolean>>").withColumnRenamed("id", id_col)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: pattern finds counted by kind, and all spans as text."""
    found = find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(text(base), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
