"""Group spelling variants: words one edit apart, and the common form each rare one goes back to.

The vocabulary is an acceptor. Composed with a transducer that edits one letter, and with
the acceptor again, it accepts exactly the pairs of words that are one edit apart. The
composition is cut into partitions by its initial state. Two words one edit apart agree in
the first half of their letters or in the second, so either half leads both of them to the same
state, forwards or backwards, and only words that share one have to meet. A partition that is
still large is cut again by half of the letters that are left. Each is then small: a task
minimises the acceptor of what remains of its words and walks through the composition.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import key_changes, sorted_blocks, stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
MIN_RATIO = 2  # a word's form occurs at least so many times as often
PARTITION_WORDS = 20_000
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROWS = 50_000


def letter_runs(text: Column) -> Column:
    """The words of a text, A to Z in lower case; none for a null text."""
    runs = F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(LETTERS), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: float = MIN_RATIO,
                      partition_words: int = PARTITION_WORDS) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each different word of a column of occurrences.

    Only words of ``min_length`` code points and ``min_count`` occurrences count. ``n_near`` is
    the number of words that differ by one inserted, deleted or replaced code point. ``form`` is
    the most frequent of them, the first in code-point order on a tie, if it occurs at least
    ``ratio`` (over 1) times as often, else null. ``root`` is the last of a word's chain of
    forms, the word itself if it has none. Nulls are left out.
    """
    word = F.col(words.columns[0])
    counted = stored(words.where(F.length(word) >= min_length).groupBy(word.alias("word")).agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "vocabulary")
    near = near_words(counted, partition_words)
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    joined = counted.join(best, "word", "left")
    has_form = -F.col("best.order") >= ratio * F.col("n")
    formed = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"),
                                  F.when(has_form, -F.col("best.order")).alias("form_n")), "word-forms")
    roots = _last_forms(formed.where("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each (word, root) to the end; every round doubles the steps taken. Forms grow in number, so there are no circles."""
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(forms.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                  F.col("further").isNotNull().alias("moved")), "word-roots")
        forms = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return forms


def near_words(counted: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """(word, near, near_n): all ordered pairs of the different words in (word, n) that are one edit apart."""
    long = F.array(F.lit(False), F.lit(True))
    # a pair belongs to the length of its shorter word, or to that of both
    rows = counted.select("word", "n", F.explode(long).alias("longer")).select(
        "word", "n", "longer", F.lit("").alias("before"), F.lit("").alias("after"), F.col("word").alias("rest"), F.lit(False).alias("inside"))
    settled, waiting = None, _halved(rows)
    while True:
        waiting = stored(waiting, "acceptor-partitions")
        large = waiting.groupBy(*_PARTITION).agg(F.count(F.lit(1)).alias("words")).where(
            (F.col("words") > partition_words) & (F.col("letters") > 1)).drop("words")
        large = stored(large, "large-partitions")
        if large.isEmpty():
            ready = waiting if settled is None else settled.union(waiting)
            return _composed(ready)
        small = waiting.join(large, _PARTITION, "left_anti").select(*waiting.columns)
        settled = small if settled is None else settled.union(small)
        waiting = _halved(waiting.join(large, _PARTITION, "left_semi").select(*waiting.columns))


# What the words of a partition share: letters read before and after, and how many are left of a shorter word.
_PARTITION = ["before", "after", "letters", "inside"]


def _halved(rows: DataFrame) -> DataFrame:
    """Each word in two partitions: one for the first half of ``rest``, and one for the second.

    With ``inside``, a letter added at the end of ``rest`` is no edit here: such pairs meet in
    the partition of the first half.
    """
    rest, letters = F.col("rest"), F.length("rest") - F.col("longer").cast("int")
    half = F.ceil(letters / 2).cast("int")
    tail = letters - half
    first = F.struct(F.concat("before", F.substr(rest, F.lit(1), half)).alias("before"), F.col("after").alias("after"),
                     tail.alias("letters"), F.col("inside").alias("inside"), F.substr(rest, half + 1).alias("rest"))
    end = F.length("rest") - tail
    second = F.struct(F.col("before").alias("before"), F.concat(F.substr(rest, end + 1), F.col("after")).alias("after"),
                      half.alias("letters"), F.lit(True).alias("inside"), F.substr(rest, F.lit(1), end).alias("rest"))
    return rows.withColumn("part", F.explode(F.array(first, second))).select("word", "n", "longer", "part.*")


def _composed(rows: DataFrame) -> DataFrame:
    """The pairs that each partition's composition accepts, in both directions."""
    keyed = rows.select(F.xxhash64(*_PARTITION).alias("partition"), *_PARTITION, "longer", "rest", "word", "n")
    order = ["partition", *_PARTITION, "longer", "rest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_blocks(batches, ["partition"], _ROWS):
            starts = np.append(np.flatnonzero(key_changes(table, ["partition"])), table.num_rows)
            several = np.flatnonzero(np.diff(starts) > 1)
            pairs: list[tuple[str, int, str, int]] = []
            for begin, end in zip(starts[several].tolist(), starts[several + 1].tolist()):
                pairs += _partition_pairs(table.slice(begin, end - begin))
            left, left_n, right, right_n = zip(*pairs) if pairs else ((), (), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(left + right, pa.string()), pa.array(right + left, pa.string()),
                                              pa.array(right_n + left_n, pa.int64())], ["word", "near", "near_n"])

    return keyed.repartition("partition").sortWithinPartitions(*order).mapInArrow(run, "word string, near string, near_n bigint")


def _partition_pairs(table: pa.Table) -> Iterator[tuple[str, int, str, int]]:
    """The pairs of one partition key; partitions whose keys share a hash are told apart."""
    parts: dict[tuple, tuple[dict, dict]] = {}
    columns = (table.column(c).to_pylist() for c in (*_PARTITION, "longer", "rest", "word", "n"))
    for *key, longer, rest, word, n in zip(*columns):
        parts.setdefault(tuple(key), ({}, {}))[longer][rest] = (word, n)
    for (_, _, _, inside), (shorter, longer) in parts.items():
        if not shorter or len(shorter) + len(longer) < 2:
            continue
        one = Acceptor(shorter)
        for a, b in one.replaced() if len(shorter) > 1 else ():
            yield *shorter[a], *shorter[b]
        for a, b in one.inserted(Acceptor(longer), at_end=not inside) if longer else ():
            yield *shorter[a], *longer[b]


class Acceptor:
    """The minimal automaton of some words of equal length, given in code-point order.

    ``states[i]`` maps letters to states; state 0 is the final one, where all words end.
    """

    def __init__(self, words):
        self.states: list[dict[str, int]] = [{}]
        self._known: dict[tuple, int] = {}
        path: list[dict[str, int]] = [{}]  # the states of the last word, which may still get arcs
        last = ""
        for word in words:
            shared = len(commonprefix((last, word)))
            self._close(path, last, shared)
            path += [{} for _ in word[shared:]]
            last = word
        self._close(path, last, 0)
        self.start = self._state(path[0]) if last else 0

    def _close(self, path: list[dict[str, int]], word: str, keep: int) -> None:
        """Settle the states beyond ``keep`` letters of a word; equal ones become one."""
        while len(path) > keep + 1:
            state = self._state(path.pop())
            path[-1][word[len(path) - 1]] = state

    def _state(self, arcs: dict[str, int]) -> int:
        if not arcs:
            return 0
        key = tuple(arcs.items())
        if key not in self._known:
            self._known[key] = len(self.states)
            self.states.append(arcs)
        return self._known[key]

    def _shared(self, own: int, other: Acceptor, its: int, without: str = "") -> Iterator[str]:
        """The endings that lead from both states to the end and do not begin with ``without``."""
        waiting = [(own, its, "")]
        while waiting:
            own, its, read = waiting.pop()
            arcs = other.states[its]
            if not its:
                yield read
            for letter, to in self.states[own].items():
                if letter in arcs and (read or letter != without):
                    waiting.append((to, arcs[letter], read + letter))

    def replaced(self) -> Iterator[tuple[str, str]]:
        """The pairs of words that differ in one letter."""
        waiting = [(self.start, "")]
        while waiting:
            state, read = waiting.pop()
            arcs = list(self.states[state].items())
            for i, (letter, to) in enumerate(arcs):
                waiting.append((to, read + letter))
                for other, beside in arcs[:i]:
                    for end in self._shared(to, self, beside):
                        yield read + letter + end, read + other + end

    def inserted(self, longer: Acceptor, at_end: bool) -> Iterator[tuple[str, str]]:
        """The pairs of an own word and one of ``longer`` that has one letter more.

        A letter added to a run of its like counts as added behind the run, so each pair
        comes once.
        """
        waiting = [(self.start, longer.start, "")]
        while waiting:
            own, its, read = waiting.pop()
            arcs = self.states[own]
            for letter, to in longer.states[its].items():
                if own or at_end:
                    for end in self._shared(own, longer, to, without=letter):
                        yield read + end, read + letter + end
                if letter in arcs:
                    waiting.append((arcs[letter], to, read + letter))
