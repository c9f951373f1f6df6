"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions and gives every position a
probability per language; a document's probabilities are the mean over its positions.
Words repeat, so a task runs the network once per distinct word it meets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.llm.textblocks import hash_spans, text_blocks, word_spans

TRAINING_DOCS = 2000
WORDS_PER_DOC = 60
HIDDEN = 16
PIECE = 16
"""Longer words are read in pieces of so many bytes."""
KNOWN_WORDS = 1_000_000
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class ByteGru:
    """Two gated recurrent layers, one per direction, and a softmax over languages."""

    def __init__(self, languages: list[str], seed: int = 11):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, 1 / np.sqrt(HIDDEN), shape).astype(np.float32)
        self.languages = languages
        self.weights = {f"{name}{way}": value for way in (0, 1) for name, value in (
            ("input", normal(256, 3 * HIDDEN)), ("gates", normal(HIDDEN, 2 * HIDDEN)), ("state", normal(HIDDEN, HIDDEN)))}
        self.weights |= {"out": normal(2 * HIDDEN, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    def _read(self, text: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """States after each position of ``text`` (positions x words), and what training needs."""
        given, gates, state = (self.weights[f"{name}{way}"] for name in ("input", "gates", "state"))
        h = np.zeros((text.shape[1], HIDDEN), np.float32)
        states, steps = np.empty((*text.shape, HIDDEN), np.float32), []
        for t, letters in enumerate(text):
            x = given[letters]
            both = _sigmoid(x[:, : 2 * HIDDEN] + h @ gates)
            reset, keep = both[:, :HIDDEN], both[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + (reset * h) @ state)
            steps.append((h, reset, keep, new))
            h = states[t] = keep * h + (1 - keep) * new
        return states, steps

    def _learn(self, text: np.ndarray, way: int, steps: list, pull: np.ndarray, grads: dict[str, np.ndarray]) -> None:
        """Backpropagation through time of ``pull``, the gradient at each state."""
        gates, state = self.weights[f"gates{way}"], self.weights[f"state{way}"]
        given, carry = np.zeros_like(self.weights[f"input{way}"]), np.zeros_like(pull[0])
        for t in range(len(text) - 1, -1, -1):
            h, reset, keep, new = steps[t]
            total = pull[t] + carry
            to_new = total * (1 - keep) * (1 - new**2)
            back = to_new @ state.T
            to_gates = np.concatenate([back * h * reset * (1 - reset), total * (h - new) * keep * (1 - keep)], 1)
            grads[f"state{way}"] += (reset * h).T @ to_new
            grads[f"gates{way}"] += h.T @ to_gates
            np.add.at(given, text[t], np.concatenate([to_gates, to_new], 1))
            carry = total * keep + back * reset + to_gates @ gates.T
        grads[f"input{way}"] += given

    def _positions(self, text: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Probabilities per position and language, with the states behind them."""
        turn = np.maximum(lengths - 1 - np.arange(len(text))[:, None], 0)
        reverse = np.take_along_axis(text, turn, 0)
        ahead, steps0 = self._read(text, 0)
        behind, steps1 = self._read(reverse, 1)
        both = np.concatenate([ahead, np.take_along_axis(behind, turn[:, :, None], 0)], 2)
        scores = both @ self.weights["out"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(2, keepdims=True))
        return scores / scores.sum(2, keepdims=True), both, [reverse, turn, steps0, steps1]

    def fit(self, text: np.ndarray, lengths: np.ndarray, labels: np.ndarray, steps: int = 500, batch: int = 512, seed: int = 5) -> None:
        """Train on words (positions x words) and their languages with Adam."""
        draw = np.random.default_rng(seed)
        first, second = ({name: np.zeros_like(w) for name, w in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = draw.integers(0, len(lengths), batch)
            size = int(lengths[some].max())
            words, sizes = text[:size, some], lengths[some]
            found, both, (reverse, turn, steps0, steps1) = self._positions(words, sizes)
            error = found
            error[:, np.arange(batch), labels[some]] -= 1
            error *= ((np.arange(size)[:, None] < sizes) / sizes.sum())[:, :, None]
            grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
            grads["out"] = both.reshape(-1, 2 * HIDDEN).T @ error.reshape(-1, error.shape[2])
            grads["bias"] = error.sum((0, 1))
            pull = (error @ self.weights["out"].T).astype(np.float32)
            self._learn(words, 0, steps0, pull[:, :, :HIDDEN], grads)
            inside = (np.arange(size)[:, None] < sizes)[:, :, None]
            self._learn(reverse, 1, steps1, np.take_along_axis(pull[:, :, HIDDEN:], turn[:, :, None], 0) * inside, grads)
            for name, grad in grads.items():
                first[name] = 0.9 * first[name] + 0.1 * grad
                second[name] = 0.99 * second[name] + 0.01 * grad**2
                self.weights[name] = (self.weights[name] - 0.02 * (1 - step / steps / 1.2) * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-7)).astype(np.float32)

    def word_sums(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Per word, the sums over its positions of the probabilities, and the number of positions."""
        text, lengths, owner = word_pieces(data, start, end)
        sums = np.zeros((len(start), len(self.languages) + 1), np.float32)
        order = np.argsort(lengths, kind="stable")
        for at in range(0, len(order), 4096):
            some = order[at : at + 4096]
            size = int(lengths[some[-1]])
            found, _, _ = self._positions(text[:size, some], lengths[some])
            found = (found * (np.arange(size)[:, None] < lengths[some])[:, :, None]).sum(0)
            np.add.at(sums, owner[some], np.concatenate([found, lengths[some, None]], 1))
        return sums


def word_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as columns of at most ``PIECE`` bytes, the pieces' lengths, and their words."""
    pieces = -(-(end - start) // PIECE)
    owner = np.repeat(np.arange(len(start)), pieces)
    begin = start[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    lengths = np.minimum(end[owner] - begin, PIECE)
    places = np.minimum(begin + np.arange(PIECE)[:, None], max(len(data) - 1, 0))
    return data[places] if len(owner) else np.empty((PIECE, 0), np.uint8), lengths, owner


_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def learn_languages(docs: DataFrame, text_column: str = "text", language_column: str = "lang", max_docs: int = TRAINING_DOCS) -> ByteGru:
    """Train on documents with a known language; of more than ``max_docs``, an even share.

    Up to ``WORDS_PER_DOC`` words, spread over its whole text, are taken of each document.
    Languages without such a document can't be predicted.
    """
    known = docs.select(F.col(text_column).alias("text"), F.col(language_column).alias("lang")).where("lang IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, max_docs / max(1, known.select("lang").count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, data, offsets in text_blocks(batch.column(0)):
                start, end, bounds = word_spans(data, offsets, _LETTERS)
                raw, found = data.tobytes(), []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    chosen = np.unique(np.linspace(a, b - 1, min(WORDS_PER_DOC, b - a)).astype(int)) if b > a else []
                    found.append(b" ".join(raw[start[i] : end[i]] for i in chosen))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(row, len(found)), pa.array(found, pa.binary())], ["lang", "words"])
                row += len(found)

    table = sample.mapInArrow(words, "lang string, words binary").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    model = ByteGru(languages)
    texts = table["words"].cast(pa.string()).combine_chunks()
    data, offsets = next(((d, o) for _, d, o in _joined(texts)), (np.empty(0, np.uint8), np.zeros(1, np.int64)))
    start, end, bounds = word_spans(data, offsets)
    if len(start):
        text, lengths, owner = word_pieces(data, start, end)
        labels = np.repeat([languages.index(name) for name in table["lang"].to_pylist()], np.diff(bounds))
        model.fit(text, lengths, labels[owner])
    return model


def _joined(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All texts of a bounded sample as a single block."""
    blocks = list(text_blocks(texts))
    if blocks:
        sizes = np.concatenate([np.diff(offsets) for _, _, offsets in blocks])
        yield 0, np.concatenate([data for _, data, _ in blocks]), np.concatenate(([0], np.cumsum(sizes)))


def predict_language(docs: DataFrame, model: ByteGru, text_column: str = "text", language_column: str = "lang_pred", score_column: str = "lang_score") -> DataFrame:
    """Add the most probable language of each whole text and its mean probability.

    A text that is null or has no letter, and any text of a model without languages, is
    ``und`` with score 0. Existing columns of these names are replaced; rows and other
    columns stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [language_column, score_column]
    kept = docs.drop(*added)
    place, names = kept.columns.index(text_column), [*kept.columns, *added]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gru = shared.value
        slots: dict[int, int] = {}
        sums = np.zeros((0, len(gru.languages) + 1), np.float32)
        for batch in batches:
            texts, pooled = batch.column(place), []
            for _, data, offsets in text_blocks(texts):
                start, end, bounds = word_spans(data, offsets, _LETTERS)
                distinct, first, inverse = np.unique(hash_spans(data, start, end, lower=False), return_index=True, return_inverse=True)
                if len(slots) > KNOWN_WORDS:
                    slots, sums = {}, sums[:0]
                keys = distinct.tolist()
                new = [i for i, key in enumerate(keys) if key not in slots]
                slots.update(zip((keys[i] for i in new), range(len(slots), len(slots) + len(new)), strict=True))
                if new:
                    sums = np.concatenate([sums, gru.word_sums(data, start[first[new]], end[first[new]])])
                mine = sums[np.fromiter(map(slots.__getitem__, keys), np.int64, len(keys))][inverse]
                total = np.concatenate([np.zeros((1, mine.shape[1])), np.cumsum(mine, 0, np.float64)])
                pooled.append(total[bounds[1:]] - total[bounds[:-1]])
            every = np.concatenate(pooled) if pooled else np.zeros((0, len(gru.languages) + 1))
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            found = lettered & (every[:, -1] > 0) & bool(gru.languages)
            shares = every[:, :-1] / np.maximum(every[:, -1:], 1)
            best = shares.argmax(1) if gru.languages else np.zeros(len(every), int)
            named = [gru.languages[k] if ok else UNKNOWN for k, ok in zip(best, found, strict=True)]
            scores = np.where(found, shares.max(1, initial=0), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(named, pa.string()), pa.array(np.clip(scores, 0, 1))], names)

    return kept.mapInArrow(predict, kept.withColumn(language_column, F.lit("")).withColumn(score_column, F.lit(0.0)).schema)
