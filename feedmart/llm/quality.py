"""Score documents by how well examples of good and bad text help to compress them.

Two zstandard dictionaries are built, one from texts labelled good and one from texts
labelled bad. A document is compressed with either; the difference of the sizes per byte
says which examples it resembles. How far it shrinks without a dictionary is the other
input, since text that repeats itself needs no examples and leaves little difference. A
logistic curve fitted to labelled texts that are in neither dictionary turns both into a
probability. Texts are compressed in pieces of a few kilobytes, so a dictionary helps
the end of a long document as much as its beginning.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 1500  # of each label
SAMPLE_CHARS = 20_000  # of a longer text, a passage of this length is used for fitting
DICTIONARY_BYTES = 32_768
_PIECE = 4096
_COMPRESSION = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}


@dataclass
class QualityModel:
    """Two dictionaries and the logistic curve over their sizes; ``weights`` is empty without examples."""

    good: bytes
    bad: bytes
    weights: list[float]
    prior: float

    def scorer(self):
        """A function from texts (bytes) to probabilities of being good."""
        if not self.weights:
            return lambda texts: np.full(len(texts), self.prior)
        sizes = _sizes(self.good, self.bad)
        return lambda texts: _logistic(_inputs([sizes(t) for t in texts]) @ np.array(self.weights))


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        label_column: str = "quality", rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> QualityModel:
    """Learn from at most ``rows`` labelled documents of each label, chosen by hash of their ids.

    ``labels`` has the id column and a label, 1 for good and 0 for bad; other labels and
    nulls are ignored. With no example of one label, every score is the share of good
    ones (0.5 if there are none at all).
    """
    label, order = F.col(label_column), F.xxhash64(id_column)
    chosen = None
    for value in (1, 0):
        some = labels.where((label == value) & F.col(id_column).isNotNull()).select(
            F.col(id_column).alias("labelled"), F.lit(value).alias("label")).distinct().orderBy(F.xxhash64("labelled"), "labelled").limit(rows)
        chosen = some if chosen is None else chosen.union(some)
    text, length = F.coalesce(text_column, F.lit("")), F.length(text_column)
    # at most 2 * rows ids; the place of a passage depends on the id
    passage = F.when(length > chars, F.substr(text, (1 + F.pmod(order, length - chars + 1)).cast("int"), F.lit(chars))).otherwise(text)
    found = docs.join(F.broadcast(chosen), F.col(id_column) == F.col("labelled")).orderBy(order, id_column).select(
        "label", passage.alias("text")).limit(4 * rows)
    examples: tuple[list, list] = [], []
    for row in found.toLocalIterator():
        examples[row.label].append(row.text.encode())
    bad, good = examples
    if len(bad) < 4 or len(good) < 4:
        return QualityModel(b"", b"", [], len(good) / len(good + bad) if good or bad else 0.5)
    good_words, bad_words = _dictionary(good[::2]), _dictionary(bad[::2])
    sizes, held = _sizes(good_words, bad_words), good[1::2] + bad[1::2]
    truth = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
    weights = _fit_logistic(_inputs([sizes(t) for t in held]), truth)
    return QualityModel(good_words, bad_words, weights.tolist(), 0.5)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a text is good; null texts count as empty."""

    @F.arrow_udf("double")
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(model.scorer()([t.as_py() or b"" for t in texts]), pa.float64())

    return run(text.cast("binary"))


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + _PIECE] for i in range(0, len(text), _PIECE)]


def _dictionary(texts: list[bytes]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t) if len(p) >= 32]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # too few examples to pick from: take their text as it is
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _sizes(good: bytes, bad: bytes):
    """A function from a text to its length and its sizes with the good, the bad and no dictionary."""
    compressors = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **_COMPRESSION) for d in (good, bad)]
    compressors.append(zstandard.ZstdCompressor(**_COMPRESSION))

    def sizes(text: bytes) -> tuple[int, ...]:
        pieces = _pieces(text)
        return len(text), *(sum(len(c.compress(p)) for p in pieces) for c in compressors)

    return sizes


def _inputs(sizes: list[tuple[int, ...]]) -> np.ndarray:
    length, good, bad, plain = np.array(sizes, dtype=float).reshape(-1, 4).T
    length = np.maximum(length, 1)
    difference = 20 * (bad - good) / (length + 20)
    shrunk = np.minimum(plain / length, 1)
    redundant = np.maximum(0.3 - shrunk, 0) * 10
    return np.column_stack([np.ones(len(length)), difference, shrunk, redundant, difference * shrunk])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(inputs: np.ndarray, truth: np.ndarray, steps: int = 50) -> np.ndarray:
    """Newton's method with both labels weighing the same and a slight pull towards zero."""
    weight = np.where(truth == 1, 0.5 / max(truth.sum(), 1), 0.5 / max((1 - truth).sum(), 1)) * len(truth)
    found, pull = np.zeros(inputs.shape[1]), np.eye(inputs.shape[1]) * 1e-2
    pull[0, 0] = 1e-6
    for _ in range(steps):
        p = _logistic(inputs @ found)
        slope = inputs.T @ (weight * (truth - p)) - pull @ found
        bend = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + pull
        found = found + np.linalg.solve(bend, slope)
    return found
