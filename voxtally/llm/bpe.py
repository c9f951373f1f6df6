"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizers`` file.

Texts repeat their words, so only words that a task hasn't met lately are merged. These
are merged together: the symbols of many words lie in one flat array, and each round finds
the ranks of all neighbouring pairs by binary search over the sorted pair keys and merges
the lowest of every word.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.textblocks import hash_spans, text_blocks, word_spans

KNOWN_WORDS = 1_000_000
"""Words a task remembers; then it starts anew, so memory stays bounded."""
NO_RANK = np.iinfo(np.int64).max


def _byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for U+0100 onwards.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(rest)) for b in range(256)]


class WordBpe:
    """A lower-casing BPE vocabulary with word ends, as its ``tokenizers`` file states it."""

    def __init__(self, spec: dict):
        model, pre = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("the file must hold a lower-casing BPE model with word ends")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.special = {text.encode(): number for text, number in special.items()}
        self.names = np.array([name for name, _ in sorted((vocab | special).items(), key=lambda item: item[1])], object)
        self.finder = regex.compile(pre[0]["pattern"]["Regex"] + r"|\n")
        self.marks = regex.compile(b"(" + (b"|".join(map(regex.escape, self.special)) or b"(?!)") + b")")
        characters = _byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.last = np.array([vocab[c + end] for c in characters], np.int64)

        pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        left, right, product = (np.array(x, np.int64) for x in zip(*((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs), strict=True))
        self.width = len(self.names)
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.products = keys[order], order, product
        # a merge may take all its places in a word at once unless its product merges earlier
        earliest = np.full(self.width, NO_RANK)
        np.minimum.at(earliest, np.concatenate([left, right]), np.tile(np.arange(len(pairs)), 2))
        self.at_once = earliest[product] > np.arange(len(pairs))
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[int, int] = {}
        self.pool = [np.empty(0, np.int32)]
        self.lengths = [np.empty(0, np.int64)]

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name not in ("slots", "pool", "lengths")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._forget()

    def _pieces(self, text: bytes) -> list[bytes]:
        """The UTF-8 pieces to merge of words joined by newlines; the newlines stay between."""
        words = text.decode("utf-8", "replace")
        if not words.isascii():  # sigma has one small form here, whatever follows
            words = unicodedata.normalize("NFC", words).replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        return [piece.encode() for piece in self.finder.findall(words.lower())]

    def _marked_pieces(self, word: bytes) -> list[bytes | int]:
        """The pieces of a word that may hold special tokens, which come as their ids."""
        pieces: list[bytes | int] = []
        for part in self.marks.split(word):
            pieces += [self.special[part]] if part in self.special else self._pieces(part)
        return pieces

    def _merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in order, and how many each piece has."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            keys = np.where(owner[:-1] == owner[1:], symbols[:-1] * self.width + symbols[1:], -1)
            found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            ranks = np.append(np.where(self.keys[found] == keys, self.ranks[found], NO_RANK), NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks, first)
            sizes = np.diff(np.append(first, len(symbols)))
            active = np.repeat(best < NO_RANK, sizes)
            if not active.all():
                done.append((owner[~active], symbols[~active]))
            best = np.repeat(best, sizes)
            here = np.flatnonzero(active & (ranks == best))
            if not len(here):
                break
            # of neighbouring places of one pair (aaa), every second one merges
            run = np.flatnonzero(np.append(True, np.diff(here) != 1))
            step = np.arange(len(here)) - np.repeat(run, np.diff(np.append(run, len(here))))
            newcomer = np.append(True, owner[here[1:]] != owner[here[:-1]])
            here = here[(step % 2 == 0) & (self.at_once[ranks[here]] | newcomer)]
            symbols[here] = self.products[ranks[here]]
            active[here + 1] = False
            symbols, owner = symbols[active], owner[active]
        owners, ids = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (owner, symbols)
        return ids[np.argsort(owners, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(pieces))

    def _learn(self, hashes: list[int], words: list[bytes]) -> None:
        """Encode new words and remember their ids."""
        marked = [i for i, word in enumerate(words) if b"<" in word and self.marks.search(word)]
        plain = words.copy()
        for i in marked:
            plain[i] = b""
        pieces: list[bytes | int] = self._pieces(b"\n".join(plain))
        breaks = np.flatnonzero(np.fromiter((piece == b"\n" for piece in pieces), bool, len(pieces)))
        count = np.diff(np.concatenate(([-1], breaks, [len(pieces)]))) - 1
        for i in reversed(marked):
            at = int(breaks[i - 1]) + 1 if i else 0
            pieces[at:at] = found = self._marked_pieces(words[i])
            count[i] = len(found)
        pieces = [piece for piece in pieces if piece != b"\n"]
        special = np.array([isinstance(piece, int) for piece in pieces], bool)
        merged, lengths = self._merge([b"\0" if isinstance(piece, int) else piece for piece in pieces]) if pieces else (np.empty(0, np.int32), np.empty(0, np.int64))
        if special.any():  # each stands as one byte so far
            merged[(np.cumsum(lengths) - lengths)[special]] = [piece for piece in pieces if isinstance(piece, int)]
        totals = np.concatenate(([0], np.cumsum(lengths)))
        ends = np.concatenate(([0], np.cumsum(count, dtype=np.int64)))
        self.slots.update(zip(hashes, range(len(self.slots), len(self.slots) + len(words)), strict=True))
        self.pool.append(merged)
        self.lengths.append(np.diff(totals[ends]))

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Token ids of the texts, block by block, and where each text's ids begin and end."""
        for _, data, offsets in text_blocks(column):
            start, end, bounds = word_spans(data, offsets)
            hashes = hash_spans(data, start, end, lower=False)
            distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
            if len(self.slots) > KNOWN_WORDS:
                self._forget()
            keys = distinct.tolist()
            new = [i for i, key in enumerate(keys) if key not in self.slots]
            if new:
                places = first[new]
                raw = data.tobytes()
                self._learn([keys[i] for i in new], [raw[a:b] for a, b in zip(start[places].tolist(), end[places].tolist(), strict=True)])
                self.pool, self.lengths = [np.concatenate(self.pool)], [np.concatenate(self.lengths)]
            slots = np.fromiter(map(self.slots.__getitem__, keys), np.int64, len(keys))[inverse]
            lengths = self.lengths[0]
            begins = (np.cumsum(lengths) - lengths)[slots]
            total = np.concatenate(([0], np.cumsum(lengths[slots])))
            yield self.pool[0][np.repeat(begins - total[:-1], lengths[slots]) + np.arange(total[-1])], total[bounds]

    def decode(self, ids: np.ndarray) -> str:
        """The names of the tokens, joined by spaces, as a vocabulary without a decoder gives them."""
        return " ".join(self.names[ids].tolist())


def load_vocabulary(path: str) -> WordBpe:
    with open(path, encoding="utf-8") as file:
        return WordBpe(json.load(file))


def encode_texts(docs: DataFrame, vocabulary: WordBpe, text_column: str = "text", ids_column: str = "token_ids", decoded_column: str | None = None) -> DataFrame:
    """Add the token ids of each text, and on request the text they decode to.

    Whole texts are encoded, special tokens in them recognised, none added. A null or
    wordless text has no ids. An existing column of the same name is replaced; rows and
    all other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = [ids_column, *([decoded_column] if decoded_column else [])]
    kept = docs.drop(*added)
    place, names = kept.columns.index(text_column), [*kept.columns, *added]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = shared.value
        for batch in batches:
            row = 0
            for ids, bounds in bpe.encode(batch.column(place)):
                part = batch.slice(row, len(bounds) - 1)
                row += len(bounds) - 1
                columns = [*part.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))]
                if decoded_column:
                    columns.append(pa.array([bpe.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = kept.select("*", F.lit(None).cast("array<int>").alias(ids_column), *([F.lit("").alias(decoded_column)] if decoded_column else [])).schema
    return kept.mapInArrow(encode, schema)


def decode_ids(rows: DataFrame, vocabulary: WordBpe, ids_column: str = "token_ids", decoded_column: str = "decoded_text") -> DataFrame:
    """Add the text that each row's token ids decode to; null ids give null."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    rows = rows.drop(decoded_column)
    place, names = rows.columns.index(ids_column), [*rows.columns, decoded_column]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if ids.as_py() is None else shared.value.decode(np.asarray(ids.values)) for ids in batch.column(place)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    return rows.mapInArrow(decode, rows.withColumn(decoded_column, F.lit("")).schema)
