"""Pack token pieces into as few training sequences as possible (vector best-fit).

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths, which is what attention within documents costs). A piece
goes into an open sequence that has room for it in every respect, a new one is
opened only if there is none. Which of them is chosen is decided by one of two
weighted rules: the least norm of what is left over, or the greatest dot product
of the piece and what is left. Both are tried, and the one that needs fewer
sequences is taken.

All three sizes follow from a piece's length, so the plan is made for lengths,
the longest first, from their histogram: it has at most ``max_tokens`` rows
whatever the corpus holds, and open sequences with equal room are handled
together. The pieces of each length are then numbered in parallel and find their
places in the plan by number. So the result is that of one packer that sees all
pieces at once, though no task does.

Defined results: a null or empty text is one piece with the end mark alone;
repeated rows are packed each for itself; other columns are ignored. A piece that
exceeds a capacity on its own is refused with an error.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postreel.operators.ordered import positions
from postreel.session import save_table, ship_package

MAX_TOKENS = 2048
END_ID = 0
RANGE_ROWS = 20_000
NORM, DOT = "norm", "dot"

# The split pattern of the byte-level BPE vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE of a ``tokenizer.json``, whose ids are in merge order.

    Special tokens are left out: in a document, their names are ordinary text.
    """
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)
    # The file writes bytes as characters: printable ones as they are, the others from U+0100 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    as_byte = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in vocabulary["added_tokens"]}
    ranks = {bytes(as_byte[c] for c in word): i for word, i in vocabulary["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("byte-bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def cut_documents(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, with_ids: bool = True) -> DataFrame:
    """Pieces of at most ``max_tokens`` ids: ``doc_id, piece, start, length,
    ids_crc32`` and, if wanted, ``ids``.

    A document's ids end with the end mark. Of a longer one only the first piece may
    be short, so that its rest fills whole sequences. ``tokenizer`` is a path that
    every executor can read.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_tokenizer(tokenizer).encode_to_numpy
        for batch in batches:
            rows: list[tuple] = []
            for row, text in enumerate(batch.column("text")):
                ids = np.append(encode(text.as_py() or "", disallowed_special=()), END_ID).astype("<u4")
                first = len(ids) % max_tokens or max_tokens
                starts = [0, *range(first, len(ids), max_tokens)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    part = ids[start:stop]
                    rows.append((row, piece, start, len(part), zlib.crc32(part.tobytes()), part))
            taken, piece, start, length, crc, ids = zip(*rows) if rows else [()] * 6
            columns = [batch.column("doc_id").take(pa.array(taken, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + (["ids"] if with_ids else [])
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + (", ids array<int>" if with_ids else "")
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


@dataclass
class Sequences:
    """``count`` sequences that hold the same lengths: ``content`` has (length, how many) in order."""

    count: int
    left: np.ndarray
    content: tuple[tuple[int, int], ...] = ()


def plan_sequences(counts: Mapping[int, int], capacity: Sequence[int], rule: str = NORM,
                   weights: Sequence[float] = (1.0, 1.0, 1.0)) -> list[Sequences]:
    """Best-fit over a histogram of lengths, longest first.

    ``capacity`` and ``weights`` are for tokens, documents and attention cost. As a
    sequence that just took a piece has less left than before, it stays the best
    choice for more of the same length; so it takes all that fit at once.
    """
    whole = np.array(capacity, np.float64)
    scale = np.array(weights) / whole
    groups: list[Sequences] = []
    room = np.zeros((0, 3))
    for length in sorted(counts, reverse=True):
        size, waiting = np.array([length, 1, length * length], np.float64), counts[length]
        if (size > whole).any():
            raise ValueError(f"a piece of {length} tokens exceeds the capacity {tuple(capacity)} of a sequence")
        left = (room - size) * scale
        score = (left ** 2).sum(1) if rule == NORM else -(room * scale * size / whole).sum(1)
        fitting = np.flatnonzero((room >= size).all(1))
        made: list[Sequences] = []
        for g in fitting[np.argsort(score[fitting], kind="stable")]:
            if not waiting:
                break
            waiting = _fill(groups[g], length, size, waiting, made)
        if waiting:
            new = Sequences(-(-waiting // int((whole // size).min())), whole)
            _fill(new, length, size, waiting, made)
            made += [new] if new.count else []
        groups = [g for g in groups if g.count] + made
        room = np.array([g.left for g in groups]).reshape(-1, 3)
    return groups


def _fill(group: Sequences, length: int, size: np.ndarray, waiting: int, made: list[Sequences]) -> int:
    """Fill sequences of a group with pieces of one length; returns how many still wait."""
    most = int((group.left // size).min())
    for each, times in ((most, min(group.count, waiting // most)), (waiting % most, 1)):
        if each and times and group.count and waiting:
            each = min(each, waiting)
            made.append(Sequences(times, group.left - each * size, (*group.content, (length, each))))
            group.count -= times
            waiting -= each * times
    return waiting


def _places(plan: list[Sequences]) -> np.ndarray:
    """Where the pieces of each length go: length, first number, pieces in each
    sequence, first sequence and offset there, by length and number."""
    rows, used, sequence = [], {}, 0
    for group in plan:
        offset = 0
        for length, each in group.content:
            rows.append((length, used.get(length, 0), each, sequence, offset))
            used[length] = used.get(length, 0) + each * group.count
            offset += length * each
        sequence += group.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS, max_documents: int | None = None,
                max_attention: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to saved pieces with a ``length``.

    Without a limit of their own, documents and attention cost are bounded by what
    ``max_tokens`` allows.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    capacity = (max_tokens, max_documents or max_tokens, max_attention or max_tokens ** 2)
    plan = min((plan_sequences(counts, capacity, rule) for rule in (NORM, DOT)), key=lambda p: sum(g.count for g in p))
    places = _places(plan)
    n_ranges = 1 + sum(counts.values()) // RANGE_ROWS
    order = F.xxhash64("doc_id", "piece", "ids_crc32")
    numbered = positions(pieces, ["length"], [order, F.col("doc_id"), F.col("piece"), F.col("ids_crc32")],
                         F.floor((order / F.lit(float(1 << 64)) + 0.5) * n_ranges).cast("bigint"), "number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 44 | places[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            row = places[np.searchsorted(keys, length << 44 | (number - 1), "right") - 1]
            within = number - 1 - row[:, 1]
            columns = {n: batch.column(n) for n in batch.schema.names if n != "number"}
            yield pa.RecordBatch.from_pydict(columns | {
                "sequence_id": pa.array(row[:, 3] + within // row[:, 2]),
                "offset": pa.array(row[:, 4] + within % row[:, 2] * length)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.select(*pieces.columns, "number").mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def join_sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id``, ``ids``, and where each piece ends in them."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"),
        F.transform("parts", lambda p: p["offset"] + p["length"]).alias("ends"))


def fit_documents(docs: DataFrame, tokenizer: str, max_tokens: int = MAX_TOKENS, with_ids: bool = True) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``max_tokens``."""
    pieces = save_table(docs.sparkSession, cut_documents(docs, tokenizer, max_tokens, with_ids), "token-pieces")
    return pack_pieces(pieces, max_tokens)


def fit_documents_query(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens, ids as digests. Without a path, the
    tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return fit_documents(docs, path, with_ids=False)
