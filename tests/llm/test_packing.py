"""Packed sequences hold every token once, in order, with hardly any padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from voxtally.llm.packing import balance_steps, byte_encoder, pack_documents, pack_tiers

SCHEMA = "doc_id long, text string, start string, window int"


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoder_equals_the_tokenizers_library(ranks, tokenizer):
    texts = ["", "a <|endoftext|> b", "Ünï 中文 🙂\t\n  x", "it's 12,5 %%", "x" + " " * 120_000 + "y", "\n" * 150_000, "a" + "\t" * 100_001 + "\n<|endoftext|>", "word" * 50_000]
    encoder = byte_encoder(ranks, 50256)
    for text in texts:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("step_tokens", [5_000, 1 << 19])
def test_every_token_lies_in_one_place(spark, ranks, tokenizer, step_tokens):
    draw = random.Random(5)
    texts = [None, "", "one", "one", " \n", *(" ".join(draw.choices(["alpha", "Beta", "größe", "42", "x\n"], k=draw.choice([3, 90, 700, 1500, 9000]))) for _ in range(150))]
    docs = spark.createDataFrame([(None if i == 7 else i, text, "s", 3) for i, text in enumerate(texts)], SCHEMA).repartition(3)
    rows = pack_documents(docs, ranks, step_tokens=step_tokens).collect()

    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in rows:
        assert 4 * row.length == len(row.ids) > 0
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        own = sorted(pieces[None if i == 7 else i], key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [row.start for row in own] == np.cumsum([0, *(row.length for row in own)])[:-1].tolist()
        assert {row.doc_tokens for row in own} == {len(ids)}
    padded = 0
    for own in sequences.values():
        own.sort(key=lambda row: row.offset)
        assert [row.offset for row in own] == np.cumsum([0, *(row.length for row in own)])[:-1].tolist()
        padded += sum(row.length for row in own) != own[0].window
        assert len({(row.window, row.step) for row in own}) == 1
    assert padded <= 3


def test_tiers_cut_only_what_no_gap_takes():
    pool = sorted((length, doc, 0) for doc, length in enumerate([1200, 700, 500, 348, 148, 200, 56]))
    packed = pack_tiers(pool, (2048, 1024, 512, 256))
    assert packed == [(2048, [(1200, 0, 0), (700, 1, 0), (148, 4, 0)]), (512, [(500, 2, 0), (12, 3, 0)]), (512, [(336, 3, 12), (56, 6, 0), (120, 5, 0)])]
    assert pool == [(80, 5, 120)]


def test_steps_differ_by_one_window_at_most():
    sizes = [2048] * 7 + [1024] * 5 + [256] * 11
    loads = [0, 0, 0]
    for size, step in zip(sizes, balance_steps(sizes, 3), strict=True):
        loads[step] += size
    assert max(loads) - min(loads) <= 256


def test_empty_table_has_no_sequences(spark, ranks):
    assert pack_documents(spark.createDataFrame([], SCHEMA), ranks).count() == 0
