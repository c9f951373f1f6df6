"""Packing documents into training sequences of several context sizes, nearly without padding.

Each task packs the documents it reads, a lot of a few million tokens at a time, so nothing
is shuffled and a lost task is simply run again. Documents longer than the longest window
fill windows of their own; what is left of them, and every shorter document, is routed to
the smallest window that holds it. Longer windows are packed first, and their gaps are filled
from the shorter tiers. Where nothing fits a gap, the longest waiting piece is cut.
"""

from __future__ import annotations

import heapq
import re
from base64 import b64decode
from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voxtally.session import ship_package

WINDOWS = (2048, 1024, 512, 256)
STEPS_PER_LOT = 4

BYTE_BPE_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How a byte-level vocabulary splits text into words before it merges bytes."""

Piece = tuple[int, int, int]
"""Length, document number and first token of a piece."""


LONG_GAP = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
"""White space too long for the look-ahead of the pattern above, which needs stack for each character."""


class ByteEncoder:
    """Byte-level encoding with the content of a rank file (a token in base 64 and its id per line)."""

    def __init__(self, ranks: bytes, end_of_text: int):
        merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.words = tiktoken.Encoding("words", pat_str=BYTE_BPE_WORDS, mergeable_ranks=merges, special_tokens={"<|endoftext|>": end_of_text})
        self.gaps = tiktoken.Encoding("gaps", pat_str=r"\s+", mergeable_ranks=merges, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's token ids; the name of the end-of-text token counts as that token."""
        parts, at = [], 0
        for gap in LONG_GAP.finditer(text):
            # the last white space before a word belongs to what follows
            end = gap.end() - (gap.end() < len(text))
            parts += [self.encode(text[at : gap.start()]), self.gaps.encode_to_numpy(text[gap.start() : end])]
            at = end
        rest = self.words.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, rest]) if parts else rest


@cache
def byte_encoder(ranks: bytes, end_of_text: int) -> ByteEncoder:
    """The encoder of a rank file, built once per process."""
    return ByteEncoder(ranks, end_of_text)


def fill_window(pool: list[Piece], size: int) -> list[Piece]:
    """Take pieces of exactly ``size`` tokens in total from ``pool``, which is sorted and holds enough.

    The longest piece that fits goes first. If none fits, the longest of all is cut, since it
    loses least context by it; its rest stays in the pool.
    """
    taken, gap = [], size
    while gap:
        fitting = bisect_right(pool, gap, key=lambda piece: piece[0])
        length, doc, start = pool.pop(fitting - 1)
        if not fitting:
            insort(pool, (length - gap, doc, start + gap))
            length = gap
        taken.append((length, doc, start))
        gap -= length
    return taken


def pack_tiers(pool: list[Piece], windows: Sequence[int]) -> list[tuple[int, list[Piece]]]:
    """Pack the sorted ``pool`` into full windows, longest tier first; too few tokens for one stay."""
    packed, tokens = [], sum(piece[0] for piece in pool)
    for size, shorter in zip(windows, [*windows[1:], 0], strict=True):
        while tokens >= size and pool[-1][0] > shorter:
            packed.append((size, fill_window(pool, size)))
            tokens -= size
    return packed


def balance_steps(sizes: list[int], steps: int) -> list[int]:
    """Deal windows, longest first, to the step with the fewest tokens so far; the step of each."""
    loads, chosen = [(0, step) for step in range(steps)], [0] * len(sizes)
    for at in sorted(range(len(sizes)), key=lambda at: -sizes[at]):
        tokens, chosen[at] = loads[0]
        heapq.heapreplace(loads, (tokens + sizes[at], chosen[at]))
    return chosen


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    id_column: str = "doc_id",
    text_column: str = "text",
    windows: Sequence[int] = WINDOWS,
    end_id: int = 1,
    end_of_text: int = 50256,
    step_tokens: int = 1 << 19,
) -> DataFrame:
    """Encode every whole text, add ``end_id``, and lay all tokens out in sequences.

    Returns one row per piece of a document: the id column, ``start`` (the document's tokens
    before it), ``length``, ``ids`` (its tokens as little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id``, ``offset`` in that sequence, ``window`` (the size it
    fills or is to be padded to) and ``step`` (sequences of one training step have nearly
    equal numbers of tokens in all steps of a lot). All sequences are full but the last one
    of each task. Documents meet their neighbours: shuffle a sorted table first if that matters.

    Null and empty texts consist of ``end_id`` alone, repeated rows are packed each, null ids
    stay null, other columns are ignored, and an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    windows, shared = sorted(windows, reverse=True), docs.sparkSession.sparkContext.broadcast(ranks)
    longest, lot_tokens = windows[0], STEPS_PER_LOT * step_tokens
    id_type = docs.schema[id_column].dataType
    longs = ["start", "length", "doc_tokens", "sequence_id", "offset", "window", "step"]
    schema = T.StructType([T.StructField("id", id_type), *[T.StructField(name, T.LongType()) for name in longs], T.StructField("ids", T.BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(shared.value, end_of_text)
        held: dict[int, tuple[object, np.ndarray]] = {}
        pool: list[Piece] = []
        full: list[tuple[int, list[Piece]]] = []
        # ids of sequences and steps are unique over all tasks, as Spark's own row ids are
        sequence = step = TaskContext.get().partitionId() << 33
        tokens, number = 0, 0

        def close(packed: list[tuple[int, list[Piece]]], ids_of: pa.DataType) -> pa.RecordBatch:
            nonlocal sequence, step
            steps = max(1, round(sum(size for size, _ in packed) / step_tokens))
            names, parts, numbers = [], [], []
            for (size, pieces), turn in zip(packed, balance_steps([size for size, _ in packed], steps), strict=True):
                offset = 0
                for length, doc, start in pieces:
                    name, ids = held[doc]
                    names.append(name)
                    parts.append(ids[start : start + length].tobytes())
                    numbers.append((start, length, len(ids), sequence, offset, size, step + turn))
                    offset += length
                sequence += 1
            step += steps
            columns = np.array(numbers, np.int64).reshape(-1, len(longs)).T
            return pa.RecordBatch.from_arrays([pa.array(names, ids_of), *map(pa.array, columns), pa.array(parts, pa.binary())], ["id", *longs, "ids"])

        ids_of = None
        for batch in batches:
            ids_of = batch.column(0).type
            for name, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(encoder.encode(text.as_py() or ""), end_id).astype("<u4")
                held[number] = name.as_py(), ids
                whole = len(ids) // longest * longest
                full += [(longest, [(longest, number, start)]) for start in range(0, whole, longest)]
                if whole < len(ids):
                    pool.append((len(ids) - whole, number, whole))
                tokens, number = tokens + len(ids), number + 1
                if tokens >= lot_tokens:
                    pool.sort()
                    yield close(full + pack_tiers(pool, windows), ids_of)
                    full, tokens = [], sum(piece[0] for piece in pool)
                    held = {doc: held[doc] for _, doc, _ in pool}
        if held:
            pool.sort()
            full += pack_tiers(pool, windows)
            yield close([*full, (longest, pool)] if pool else full, ids_of)

    packed = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(pack, schema)
    return packed.select(F.col("id").alias(id_column), "start", "length", "ids", *longs[2:])
