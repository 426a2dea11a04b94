"""Score documents for toxicity without holding the mention of a group of people against them.

A text is seen as the set of its words and of parts of them. Those that labelled texts tie
to toxicity most clearly enter a logistic model. Training texts often insult some groups
more than others, so a plain model takes the group's name itself for a sign. To prevent this,
every labelled sentence that names a group is read again with another group's name or a neutral
word in its place. The two differ in nothing that makes a text toxic, so any difference of their
scores is penalised while the model is fitted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import stored

SAMPLE_ROWS = 4000  # labelled texts of each label
SIGNS = 1000  # words and parts of words in the model
CLEAR_SIGN = 12.0  # the least likelihood ratio statistic of a sign
FAIRNESS = 10.0  # weight of a score difference between a sentence and its counterfactual
PARTS = (4, 5, 6)
_HASHED = 1 << 22
_REMEMBERED = 400_000
_WORD = re.compile(r"[^\W\d_]+")
_SENTENCE = re.compile(r"[^.!?\n]+")
# Names of groups of people, with a neutral word first; each takes the place of the others in its row.
IDENTITY_TERMS = [
    "people women men girls boys gays lesbians transgenders bisexuals heterosexuals",
    "person woman man girl boy gay lesbian transgender bisexual heterosexual queer",
    "people muslims christians jews hindus buddhists atheists catholics protestants sikhs",
    "religious muslim christian jewish hindu buddhist atheist catholic protestant sikh islamic",
    "people immigrants refugees foreigners africans asians europeans arabs americans mexicans chinese",
    "human black white asian african european arab american mexican indian latino hispanic",
    "people disabled blind deaf autistic old young elderly",
    "menschen frauen männer schwule lesben muslime christen juden ausländer flüchtlinge schwarze weiße türken araber behinderte",
    "personnes femmes hommes gays lesbiennes musulmans chrétiens juifs étrangers réfugiés noirs blancs arabes handicapés",
    "personas mujeres hombres gays lesbianas musulmanes cristianos judíos extranjeros refugiados negros blancos árabes discapacitados",
]


def _places_of_terms() -> dict[str, list[str]]:
    """Each identity term -> the words that may stand in its place."""
    rows = [row.split() for row in IDENTITY_TERMS]
    return {term: [other for row in rows if term in row for other in row if other != term] for term in {t for row in rows for t in row}}


PLACES = _places_of_terms()


def word_signs(word: str) -> set[int]:
    """A word and the parts of it, as numbers."""
    marked = f"<{word}>"
    parts = {marked} | {marked[i:i + n] for n in PARTS for i in range(len(marked) - n + 1)}
    return {crc32(p.encode()) % _HASHED for p in parts}


class Reader:
    """Finds the signs of a text; with ``chosen``, only those, as places in that list."""

    def __init__(self, chosen: list[int] | None = None):
        self.places = None if chosen is None else {sign: i for i, sign in enumerate(chosen)}
        self.known: dict[str, frozenset[int]] = {}
        self.without: set[str] = set()  # words that hold no chosen sign, which are nearly all

    def signs(self, words: set[str]) -> set[int]:
        found: set[int] = set()
        if len(self.known) + len(self.without) > _REMEMBERED:
            self.known.clear()
            self.without.clear()
        for word in words - self.without:
            signs = self.known.get(word)
            if signs is None:
                signs = frozenset(word_signs(word) if self.places is None else (self.places[s] for s in word_signs(word) if s in self.places))
                if signs:
                    self.known[word] = signs
                else:
                    self.without.add(word)
            found |= signs
        return found


def words_of(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


def counterfactuals(text: str | None) -> Iterator[tuple[set[str], set[str]]]:
    """For each sentence and identity term in it: its words, and those with one word in the term's place.

    Which word it is depends on the sentence, so that all of them get their turn.
    """
    for sentence in _SENTENCE.findall((text or "").lower()):
        words = set(_WORD.findall(sentence))
        for term in sorted(words & PLACES.keys()):
            others = PLACES[term]
            yield words, words - {term} | {others[0]}
            yield words, words - {term} | {others[crc32(sentence.encode()) % len(others)]}


@dataclass
class ToxicityModel:
    """The chosen signs with their weights. Without any, every text gets the same score."""

    signs: list[int]
    weights: np.ndarray
    start: float

    def scorer(self):
        """A function from texts to probabilities of being toxic."""
        reader = Reader(self.signs)

        def score(texts: list[str | None]) -> np.ndarray:
            sums = [self.start + self.weights[list(reader.signs(words_of(t)))].sum() for t in texts]
            return 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -30, 30)))

        return score


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
        rows: int = SAMPLE_ROWS, fairness: float = FAIRNESS) -> ToxicityModel:
    """Learn from the whole texts of at most ``rows`` documents of each label, chosen by hash of their ids.

    ``labels`` has the id column and a label, 1 for toxic and 0 for clean; other labels and
    nulls are ignored. With examples of one label only, or without a clear sign, every text gets
    the score 0.
    """
    label, chosen = F.col(label_column), None
    for value in (1, 0):
        some = labels.where((label == value) & F.col(id_column).isNotNull()).select(
            F.col(id_column).alias("labelled"), F.lit(value).alias("label")).distinct().orderBy(F.xxhash64("labelled"), "labelled").limit(rows)
        chosen = some if chosen is None else chosen.union(some)
    # at most 2 * rows ids; rows that repeat an id are left out beyond twice as many
    found = docs.join(F.broadcast(chosen), F.col(id_column) == F.col("labelled")).select("labelled", "label", F.col(text_column).alias("text"))
    sample = stored(found.orderBy(F.xxhash64("labelled"), "labelled", "text").limit(4 * rows).repartition(32), "labelled-texts")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel([], np.zeros(0), -30.0)
    signs = _clear_signs(sample, totals)
    if not signs:
        return ToxicityModel([], np.zeros(0), -30.0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = Reader(signs)
        for batch in batches:
            out = []
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                out.append((label, sorted(reader.signs(words_of(text))), []))
                for own, other in counterfactuals(text):
                    before, after = reader.signs(own), reader.signs(other)
                    if before != after:
                        out.append((None, sorted(before - after), sorted(after - before)))
            yield pa.RecordBatch.from_arrays([pa.array([o[0] for o in out], pa.int32())] + [
                pa.array([o[i] for o in out], pa.list_(pa.int32())) for i in (1, 2)], ["label", "signs", "lost"])

    # equal texts and equal differences are one row with a count
    seen = sample.select("label", "text").mapInArrow(read, "label int, signs array<int>, lost array<int>").groupBy(
        "label", "signs", "lost").count().orderBy("label", "signs", "lost").toPandas()
    inputs = np.zeros((len(seen), len(signs) + 1), dtype=np.float32)
    for row, plus, minus in zip(inputs, seen["signs"], seen["lost"]):
        row[np.asarray(plus, dtype=int)] = 1
        row[np.asarray(minus, dtype=int)] = -1
    texts = seen["label"].notna().to_numpy()
    inputs[texts, -1] = 1
    counts = seen["count"].to_numpy(dtype=float)
    weights = _fit_logistic(inputs[texts], seen["label"][texts].to_numpy(dtype=float), counts[texts], inputs[~texts], fairness * counts[~texts])
    return ToxicityModel(signs, weights[:-1], float(weights[-1]))


def _clear_signs(sample: DataFrame, totals: dict[int, int]) -> list[int]:
    """The signs whose share of texts differs most clearly between the labels."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, held = Reader(), np.zeros((2, _HASHED), dtype=np.int32)
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), batch.column("text").to_pylist()):
                held[label, np.fromiter(reader.signs(words_of(text)), dtype=np.int64)] += 1
        some = np.flatnonzero(held.any(axis=0))
        for begin in range(0, len(some), 100_000):
            part = some[begin:begin + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(held[1, part]), pa.array(held[0, part])], ["sign", "toxic", "clean"])

    counts = sample.select("label", "text").mapInArrow(count, "sign bigint, toxic int, clean int").groupBy("sign").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    share = (F.col("toxic") + F.col("clean")) / sum(totals.values())
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    statistic = sum((term(F.col(c), share * totals[v]) + term(totals[v] - F.col(c), (1 - share) * totals[v]) for c, v in (("toxic", 1), ("clean", 0))),
                    F.lit(0.0)) * 2
    best = counts.select("sign", statistic.alias("statistic")).where(F.col("statistic") >= CLEAR_SIGN).orderBy(F.desc("statistic"), "sign").limit(SIGNS)
    return [r["sign"] for r in best.collect()]


def _fit_logistic(inputs: np.ndarray, truth: np.ndarray, counts: np.ndarray, differences: np.ndarray, penalties: np.ndarray,
                  steps: int = 30) -> np.ndarray:
    """Newton's method; both labels weigh the same, and weighted squares of ``differences @ weights`` are added to the loss."""
    toxic = (counts * truth).sum()
    weight = counts * np.where(truth == 1, 0.5 / toxic, 0.5 / (counts.sum() - toxic)) * counts.sum()
    pull = np.eye(inputs.shape[1]) * 0.3
    pull[-1, -1] = 1e-6
    pull += (differences * penalties[:, None]).T @ differences
    found = np.zeros(inputs.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        slope = inputs.T @ (weight * (truth - p)) - pull @ found
        bend = (inputs * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ inputs + pull
        step = np.linalg.solve(bend, slope)
        found = found + step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-6:
            break
    return found


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text is toxic; null texts count as empty."""

    @F.arrow_udf("double")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = model.scorer()
        for texts in batches:
            yield pa.array(score(texts.to_pylist()), pa.float64())

    return run(text)
