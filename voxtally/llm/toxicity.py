"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up word weights, so it can't tell an insult from an insult aimed at a
group of people. The factorization machine also weighs every pair of terms, through short
vectors per term, at the cost of a linear one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.textblocks import hash_spans, mix, text_blocks, word_spans
from voxtally.sources.storage import materialize

TRAINING_DOCS = 12_000
"""Labelled documents to learn from, at most about so many."""
MAX_TERMS = 4096
LEAST_Z = 5.0
"""How many deviations from chance a term's share of toxic documents must lie."""
STEM_BYTES = 5
BETWEEN_WORDS = bytes(b for b in range(128) if not chr(b).isalnum())


def document_terms(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Hashed terms block by block: text number within the block, term hash, number of texts.

    The terms of a text are its words (lower-cased A-Z) and their first five bytes, by
    which inflected and compound forms of a word meet.
    """
    for _, data, offsets in text_blocks(column):
        start, end, bounds = word_spans(data, offsets, BETWEEN_WORDS)
        stems = mix(hash_spans(data, start, np.minimum(start + STEM_BYTES, end)))
        texts = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        yield np.concatenate([texts, texts]), np.concatenate([hash_spans(data, start, end), stems]), len(offsets) - 1


@dataclass
class FactorizationMachine:
    """``bias + sum(w) + sum over pairs of <v_i, v_j>`` over the known terms of a text."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, texts: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
        """Probability of label 1 for ``count`` texts, given their (text, term) pairs."""
        rows, known = _known_terms(self.terms, texts, terms)
        return _sigmoid(self._margins(rows, known, count)[0])

    def _margins(self, rows: np.ndarray, known: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        linear = np.bincount(rows, self.weights[known], count)
        vectors = self.factors[known]
        sums = np.stack([np.bincount(rows, column, count) for column in vectors.T], 1)
        squares = np.bincount(rows, (vectors**2).sum(1), count)
        return self.bias + linear + ((sums**2).sum(1) - squares) / 2, sums


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _known_terms(known: np.ndarray, texts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, number of the term in ``known``) pairs; other terms are left out."""
    if not len(known) or not len(terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    hit = known[at] == terms
    pairs = np.unique(texts[hit].astype(np.int64) * len(known) + at[hit])
    return pairs // len(known), pairs % len(known)


def telling_terms(sample: DataFrame, least_z: float = LEAST_Z) -> np.ndarray:
    """The terms whose share of documents differs clearly between the labels, sorted."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, row = batch.column(1).to_numpy(), 0
            for texts, terms, size in document_terms(batch.column(0)):
                order = np.lexsort((texts, terms))
                texts, terms = texts[order], terms[order]
                fresh = np.append(True, (np.diff(texts) != 0) | (terms[1:] != terms[:-1]))[: len(terms)]
                found, number = np.unique(terms[fresh], return_inverse=True)
                toxic = np.bincount(number, labels[row + texts[fresh]], len(found))
                row += size
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(np.bincount(number, minlength=len(found))), pa.array(toxic)], ["term", "docs", "toxic"])

    share = sample.agg(F.avg("label")).first()[0]
    counts = sample.select("text", "label").mapInArrow(count, "term bigint, docs bigint, toxic double")
    counts = counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    z = F.abs(F.col("toxic") - F.col("docs") * share) / F.sqrt(F.col("docs") * share * (1 - share) + 1)
    telling = counts.select("term", z.alias("z")).where(F.col("z") >= least_z).orderBy(F.desc("z"), "term").limit(MAX_TERMS)
    return np.sort(np.asarray(telling.toArrow()["term"], np.int64).view(np.uint64))


def train(chosen: np.ndarray, rows: np.ndarray, known: np.ndarray, labels: np.ndarray, rank: int = 4, steps: int = 400, seed: int = 7) -> FactorizationMachine:
    """Fit the machine to labels by full-batch Adam on logistic loss.

    ``rows`` and ``known`` list which documents have which of the ``chosen`` terms.
    """
    draw = np.random.default_rng(seed)
    share = labels.mean()
    model = FactorizationMachine(chosen, float(np.log(share / (1 - share))), np.zeros(len(chosen)), draw.normal(0, 0.1, (len(chosen), rank)))
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, steps + 1):
        margins, sums = model._margins(rows, known, len(labels))
        error = (_sigmoid(margins) - labels) / len(labels)
        mine = error[rows]
        pulls = [
            error.sum(),
            np.bincount(known, mine, len(chosen)) + 1e-5 * model.weights,
            np.stack([np.bincount(known, mine * (sums[rows, k] - model.factors[known, k]), len(chosen)) for k in range(rank)], 1) + 1e-5 * model.factors,
        ]
        moves = []
        for moment, pull in zip(moments, pulls, strict=True):
            moment[0] = 0.9 * moment[0] + 0.1 * pull
            moment[1] = 0.999 * moment[1] + 0.001 * pull**2
            moves.append(0.05 * moment[0] / (1 - 0.9**step) / (np.sqrt(moment[1] / (1 - 0.999**step)) + 1e-8))
        model.bias -= float(moves[0])
        model.weights = model.weights - moves[1]
        model.factors = model.factors - moves[2]
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", max_docs: int = TRAINING_DOCS) -> FactorizationMachine:
    """Learn from labelled documents; of more than ``max_docs``, an even share by id.

    Rows with a null id or label teach nothing, null texts teach that no term was there,
    and repeated rows count as often as they come.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label")).where("id IS NOT NULL AND label IS NOT NULL")
    share = min(1.0, max_docs / max(1, known.count()))
    known = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).groupBy("id").agg(F.max("label").alias("label"))

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = materialize(texts.join(known, "id").select("text", "label"), "labelled-texts")
    found = [row["label"] for row in sample.select("label").distinct().collect()]
    if len(found) < 2:  # nothing to tell apart
        return FactorizationMachine(np.empty(0, np.uint64), 4.0 if found == [1.0] else -4.0, np.empty(0), np.empty((0, 1)))
    chosen = telling_terms(sample)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts, terms, size in document_terms(batch.column(0)):
                rows, known = _known_terms(chosen, texts, terms)
                bounds = pa.array(np.searchsorted(rows, np.arange(size + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, size), pa.ListArray.from_arrays(bounds, pa.array(known))], ["label", "known"])
                row += size

    table = sample.mapInArrow(gather, "label double, known array<bigint>").toArrow()
    known_terms = table["known"].combine_chunks()
    rows = np.repeat(np.arange(len(table)), known_terms.value_lengths().to_numpy())
    return train(chosen, rows, known_terms.flatten().to_numpy(), table["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add the probability (0 to 1) that each whole text is toxic.

    Null, empty and wordless texts get the score of a text without known terms. An existing
    column of the same name is replaced; rows and other columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop(score_column)
    place, names = kept.columns.index(text_column), [*kept.columns, score_column]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(*block) for block in document_terms(batch.column(place))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]))], names)

    return kept.mapInArrow(score, kept.withColumn(score_column, F.lit(0.0)).schema)
