"""Token counts of whole texts, also of texts too long to be encoded in one piece.

A text longer than a chunk is encoded in chunks that overlap. Two chunks are
joined at a token that both of them have at the same place. Byte-pair merges are
taken in a fixed order of preference, so a merge of the whole text that crossed
either edge of that token would also have happened in the chunk that holds both
sides of the edge: the joined tokens are exactly those of the whole text. Where
two chunks share no token, the overlap is widened.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transferlake.llm.columns import quoted
from transferlake.session import ship_library

CHUNK = 1 << 16  # characters encoded at once
OVERLAP = 1 << 8


@lru_cache(maxsize=2)
def _processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The tokenizer, and how many characters each piece stands for; of a character's bytes only the first counts."""
    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = [found.id_to_piece(k) for k in range(found.get_piece_size())]
    sizes = [int(not 0x80 <= int(p[3:5], 16) < 0xC0) if found.is_byte(k) else len(p) for k, p in enumerate(pieces)]
    return found, np.array(sizes, dtype=np.int64)


def read_model(path: str) -> bytes:
    """The bytes of a byte-pair SentencePiece model that takes texts as they are."""
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as file:
        model = file.read()
    known = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules = known.normalizer_spec
    if known.trainer_spec.model_type != known.trainer_spec.BPE or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError(f"{path} is no byte-pair model without text normalisation")
    return model


def token_ends(model: bytes, text: str) -> np.ndarray:
    """Where each token of ``text`` ends, in characters; a token for the space put before a text ends at 0."""
    tokenizer, sizes = _processor(model)
    ends = np.cumsum(sizes[np.array(tokenizer.encode(text), dtype=np.int64)])
    return ends - (ends[-1] - len(text)) if len(ends) else ends


def splice(ends_of: Callable[[str], np.ndarray], text: str, chunk: int, overlap: int) -> int | None:
    """The number of tokens of ``text``, or None if chunks share no token in half of their length."""
    ends, upto, joined, total = ends_of(text[:chunk]), min(chunk, len(text)), -1, 0
    while upto < len(text):
        wide = overlap
        while True:
            if 2 * wide > chunk:
                return None
            start = upto - wide
            more = start + ends_of(text[start:start + chunk])
            common = np.intersect1d(ends, more)
            common = common[(common > start) & (common >= joined)]
            if len(common) > 1:
                break
            wide *= 2
        total += int(((ends > joined) & (ends <= common[-1])).sum())
        ends, upto, joined = more, min(start + chunk, len(text)), common[-1]
    return total + int((ends > joined).sum())


def count_tokens(model: bytes, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The number of tokens of one text; chunks grow fourfold where they can't be joined."""
    while chunk < len(text):
        found = splice(lambda part: token_ends(model, part), text, chunk, overlap)
        if found is not None:
            return found
        chunk, overlap = 4 * chunk, 4 * overlap
    return len(_processor(model)[0].encode(text))


def _count_rows(model: bytes, chunk: int, overlap: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, _ = _processor(model)
        for batch in batches:
            texts = batch.column("text")
            counts = np.zeros(len(texts), dtype=np.int64)
            waiting, size = [], 0
            for k in range(len(texts)):
                text = texts[k].as_py() or ""
                if len(text) > chunk:
                    counts[k] = count_tokens(model, text, chunk, overlap)
                else:
                    waiting.append((k, text))
                    size += len(text)
                if size > chunk or k == len(texts) - 1:
                    for (at, _), ids in zip(waiting, tokenizer.encode([x for _, x in waiting], num_threads=1)):
                        counts[at] = len(ids)
                    waiting, size = [], 0
            yield pa.record_batch({"id": batch.column("id"), "n_bytes": batch.column("n_bytes"), "n_tokens": counts})

    return run


def count_document_tokens(docs: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                          text_col: str = "text", chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Count the tokens that a SentencePiece model makes of every text.

    No begin, end or other special tokens are added, and their strings are
    ordinary text. ``model_path`` is read where the job starts, not on the
    executors.

    Returns one row per input row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more tokens than ``limit``). Null and empty texts have no
    bytes and no tokens. Repeated rows and rows without an id are counted like
    others; other columns of ``docs`` are ignored.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce(F.col(quoted(text_col)), F.lit(""))
    rows = docs.select(F.col(quoted(id_col)).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(_count_rows(read_model(model_path), chunk, overlap), f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document by the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_document_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), model)
