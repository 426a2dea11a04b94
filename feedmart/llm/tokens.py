"""Token counts that follow edits without encoding a document again.

A text is cut into units that a tokenizer never joins: white space with the run of other
characters behind it. Leaves of a few units carry their token counts, and a binary tree
over the leaves carries the sums. An edit re-encodes the leaves it touches, with one
more on a side where it reaches a leaf's border and so may join or part units, and
updates the sums above them. The result is the tree of the new text, so that edits can
follow one another; besides the text, the stored tree is all that they need.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from struct import pack
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedmart.llm.common import free_name

# Unicode's White_Space characters
_BLANK = r"\t-\r \x85\xa0  -     　"
_UNIT = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
_BLANK_FOR_SPLIT_ONLY = "\x1c\x1d\x1e\x1f"  # str.split takes these for white space, tokenizers don't
_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-įıĳ-ňŊ-ſА-я]+(?![^\W\d_])")  # all letters up to the next other character
_WORD_END = b"\xff"  # occurs in no text
_CACHED_CHARS = 40
_CACHED_UNITS = 250_000
LEAF_UNITS = 64
TREE_TYPE = "struct<ends: array<int>, sums: array<int>>"


class UnitEncoder:
    """Token ids, as little-endian 32-bit numbers, of texts and of their units, which it remembers.

    Needs a BPE tokenizer whose pre-tokenizer never joins characters across the start of
    a run of white space, as those derived from GPT-2's and CLIP's do. When half full, it sets
    its units aside, and takes back those that are asked for again before it next does so.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}
        self.drops_blanks = self._ids("a b\n\t c ") == self._ids("a") + self._ids("b") + self._ids("c")
        self.merge_word = word_merger(self.tokenizer) if self.drops_blanks else None

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def __getitem__(self, unit: str) -> bytes:
        return self.known[unit] if unit in self.known else self._ids(unit)

    def _units(self, text: str) -> list[str]:
        """Units of a text, without the white space where the tokenizer drops it."""
        if self.drops_blanks and not any(c in text for c in _BLANK_FOR_SPLIT_ONLY):
            return text.split()
        return _UNIT.findall(text)

    def _add(self, units: list[str]) -> None:
        """Encode units, which begin with white space if it counts, in one go; each gets the tokens that begin in it."""
        between = " " if self.drops_blanks else ""
        found = self.tokenizer.encode(between.join(units), add_special_tokens=False)
        ids = np.array(found.ids, dtype="<u4").tobytes()
        starts = np.fromiter(chain.from_iterable(found.offsets), dtype=np.int64, count=len(ids) // 2)[::2]
        cuts = 4 * np.searchsorted(starts, np.cumsum([len(u) + len(between) for u in units]))
        begin = 0
        for unit, end in zip(units, cuts.tolist()):
            self.known[unit] = ids[begin:end]
            begin = end

    def _add_merged(self, units: list[str]) -> list[str]:
        """Encode the units that begin with a word by its merges alone; returns the others."""
        others = []
        for unit in units:
            word = _WORD.match(unit)
            if word is None or not is_normalized("NFC", unit):
                others.append(unit)
                continue
            ids, rest = self.merge_word(word[0].lower().encode() + _WORD_END), unit[word.end():]
            if rest and rest not in self.known:
                self.known[rest] = self._ids(rest)
            self.known[unit] = pack(f"<{len(ids)}I", *ids) + (self.known[rest] if rest else b"")
        return others

    def encode(self, text: str) -> bytes:
        """The ids of a whole text, four bytes each."""
        units = self._units(text)
        if len(self.known) > _CACHED_UNITS // 2:
            self.earlier, self.known = self.known, {}
        new = set(units).difference(self.known)
        again = new & self.earlier.keys()
        self.known.update((u, self.earlier[u]) for u in again)
        new -= again
        alone = {u for u in new if len(u) > _CACHED_CHARS}
        if new and not self.drops_blanks:  # the first may lack white space before it, the last may be nothing else
            alone |= new & {units[0], units[-1]}
        rest = list(new - alone)
        if self.merge_word:
            rest = self._add_merged(rest)
        if rest:
            self._add(rest)
        self.known.update((u, self._ids(u)) for u in alone)
        ids = b"".join(map(self.known.__getitem__, units))
        for unit in alone:
            del self.known[unit]
        return ids

    def count(self, text: str) -> int:
        return len(self.encode(text)) // 4


def word_merger(tokenizer: Tokenizer) -> Callable[[bytes], list[int]] | None:
    """A function from a lower-case word's bytes and ``_WORD_END`` to its ids, for byte-level BPE with word ends.

    It skips the normalising and splitting that a single word doesn't need. None for
    tokenizers of another kind.
    """
    model = json.loads(tokenizer.to_str())["model"]
    if model["type"] != "BPE" or model["end_of_word_suffix"] != "</w>" or model["dropout"]:
        return None
    special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    vocabulary = {t: i for t, i in model["vocab"].items() if t not in special}
    order = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if order != sorted(order) or len(order) + 512 != len(vocabulary) or min(order) < 512:
        return None  # ids don't tell which merge comes first
    # printable bytes stand for themselves, the others for the characters from 256 on
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(byte[c] for c in t.removesuffix("</w>")) + (_WORD_END if t.endswith("</w>") else b""): i
             for t, i in vocabulary.items()}
    return tiktoken.Encoding("words", pat_str=".", mergeable_ranks=ranks, special_tokens={})._encode_single_piece


@lru_cache(maxsize=4)
def encoder(path: str) -> UnitEncoder:
    """One encoder per file and Python process, so its cache outlives a batch."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return UnitEncoder(path)


def build_tree(text: str, encode: UnitEncoder, leaf_units: int = LEAF_UNITS) -> tuple[np.ndarray, np.ndarray]:
    """(ends, sums): where each leaf ends in the text, and the tree of token sums.

    ``sums[1]`` is the whole count; node i has the children 2i and 2i + 1, and the
    leaves follow the inner nodes.
    """
    encode.encode(text)  # all units of the text at once
    units = _UNIT.findall(text)
    ends = np.cumsum([len(u) for u in units], dtype=np.int64)[leaf_units - 1::leaf_units] if units else np.zeros(0, np.int64)
    counts = [sum(len(encode[u]) for u in units[i:i + leaf_units]) // 4 for i in range(0, len(units), leaf_units)]
    if len(counts) > len(ends):
        ends = np.append(ends, len(text))
    width = 1 << max(0, len(counts) - 1).bit_length()
    sums = np.zeros(2 * width, dtype=np.int64)
    sums[width:width + len(counts)] = counts
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return ends, sums


def recount(text: str, ends: np.ndarray, sums: np.ndarray, edits: list[tuple[int, int, str]],
            encode: UnitEncoder) -> tuple[np.ndarray, np.ndarray, int]:
    """The tree after ``edits`` as (ends, sums), and how many characters were encoded for them.

    An edit (start, end, replacement) is stated in positions of the old text; edits are
    sorted and do not overlap. The number of leaves stays, so a leaf grows with what is
    inserted there, and some may become empty.
    """
    last = len(ends) - 1
    if last < 0:
        return _all_anew(text, edits, encode)
    sums, width, encoded = sums.copy(), len(sums) // 2, 0
    starts = np.concatenate(([0], ends[:-1]))
    sizes = ends - starts
    at = 0
    while at < len(edits):
        low = int(np.searchsorted(ends, edits[at][0], side="right"))
        low = min(low, last)
        if edits[at][0] <= starts[low]:
            low = int(np.searchsorted(ends, starts[low]))  # the leaf before it that isn't empty
        high, stop = low, at
        while stop < len(edits) and (stop == at or edits[stop][0] <= ends[high]):
            high = max(high, min(last, int(np.searchsorted(ends, edits[stop][1], side="right"))))
            stop += 1
        pieces, begin = [], int(starts[low])
        for start, end, new in edits[at:stop]:
            pieces += [text[begin:start], new]
            begin = end
        changed = "".join(pieces) + text[begin:int(ends[high])]
        if low and not changed[:1].isspace() or high < last and changed[-1:].isspace() or not changed:
            return _all_anew(text, edits, encode)  # the edits removed the borders themselves
        encoded += len(changed)
        parts = [changed] if low == high else _shared_out(changed, high - low + 1)
        sums[width + low:width + high + 1] = [encode.count(part) for part in parts]
        sizes[low:high + 1] = [len(part) for part in parts]
        left, right = (width + low) // 2, (width + high) // 2
        while left:
            for node in range(left, right + 1):
                sums[node] = sums[2 * node] + sums[2 * node + 1]
            left, right = left // 2, right // 2
        at = stop
    return np.cumsum(sizes), sums, encoded


def _shared_out(text: str, leaves: int) -> list[str]:
    """The text cut between units into one part for each leaf; the last ones may be empty."""
    units = _UNIT.findall(text)
    size = -(-len(units) // leaves)
    return ["".join(units[i * size:(i + 1) * size]) for i in range(leaves)]


def edited_text(text: str, edits: list[tuple[int, int, str]]) -> str:
    pieces, begin = [], 0
    for start, end, new in edits:
        pieces += [text[begin:start], new]
        begin = end
    return "".join(pieces) + text[begin:]


def _all_anew(text: str, edits: list[tuple[int, int, str]], encode: UnitEncoder) -> tuple[np.ndarray, np.ndarray, int]:
    whole = edited_text(text, edits)
    return *build_tree(whole, encode), len(whole)


def token_tree(text: Column, tokenizer: str) -> Column:
    """The count tree of each text; null texts count as empty."""

    @F.arrow_udf(TREE_TYPE)
    def run(texts: pa.Array) -> pa.Array:
        encode = encoder(tokenizer)
        trees = [build_tree(t.as_py() or "", encode) for t in texts]
        return pa.StructArray.from_arrays([pa.array([e for e, _ in trees], pa.list_(pa.int32())),
                                           pa.array([s for _, s in trees], pa.list_(pa.int32()))], ["ends", "sums"])

    return run(text)


def edited_counts(text: Column, tree: Column, edits: Column, tokenizer: str) -> Column:
    """struct(n_tokens, n_encoded): the count after the edits, and the characters encoded for it.

    ``edits`` is array<struct<start int, end int, text string>> in code points of the old
    text, sorted and without overlaps; null means none.
    """

    @F.arrow_udf("n_tokens bigint, n_encoded bigint")
    def run(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        encode, tokens, encoded = encoder(tokenizer), [], []
        for t, tree, change in zip(texts, trees, changes):
            some, (ends, sums), done = _edits(change), _tree(tree), 0
            if some:
                _, sums, done = recount(t.as_py() or "", ends, sums, some, encode)
            tokens.append(int(sums[1]))
            encoded.append(done)
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(encoded, pa.int64())], ["n_tokens", "n_encoded"])

    return run(text, tree, edits)


def edited(text: Column, tree: Column, edits: Column, tokenizer: str) -> Column:
    """struct(text, tree): a text after edits as for ``edited_counts``, with the count tree for the next ones.

    A null text counts as empty and stays null if there are no edits.
    """

    @F.arrow_udf(f"text string, tree {TREE_TYPE}")
    def run(texts: pa.Array, trees: pa.Array, changes: pa.Array) -> pa.Array:
        encode, new = encoder(tokenizer), []
        for t, tree, change in zip(texts, trees, changes):
            old, some, (ends, sums) = t.as_py(), _edits(change), _tree(tree)
            if some:
                ends, sums, _ = recount(old or "", ends, sums, some, encode)
                old = edited_text(old or "", some)
            new.append({"text": old, "tree": {"ends": ends, "sums": sums}})
        integers = pa.list_(pa.int32())
        return pa.array(new, pa.struct([("text", pa.string()), ("tree", pa.struct([("ends", integers), ("sums", integers)]))]))

    return run(text, tree, edits)


def _tree(stored: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    return stored["ends"].values.to_numpy(), stored["sums"].values.to_numpy()


def _edits(change: pa.ListScalar) -> list[tuple[int, int, str]]:
    return [(e["start"], e["end"], e["text"] or "") for e in change.as_py() or []]


def replacements(text: Column, pattern: str, replacement: str) -> Column:
    """The edits that replace every match of a Python pattern in a text."""

    @F.arrow_udf("array<struct<start: int, end: int, text: string>>")
    def run(texts: pa.Array) -> pa.Array:
        find = re.compile(pattern).finditer
        found = [[{"start": m.start(), "end": m.end(), "text": replacement} for m in find(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("text", pa.string())])))

    return run(text)


def counts_after_replacing(docs: DataFrame, tokenizer: str, pattern: str, replacement: str,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: tokens now, edits, tokens after them, and characters encoded for the edits.

    Answers what a masking rule would do to a corpus's token budget. Null texts count
    as empty; rows that share an id or have none are counted each on its own.
    """
    tree, edits, after = (free_name(docs, x) for x in ("_tree", "_edits", "_after"))
    text = F.col(text_column)
    counted = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"), token_tree(text, tokenizer).alias(tree),
                          replacements(text, pattern, replacement).alias(edits))
    return counted.select("doc_id", F.get(f"{tree}.sums", F.lit(1)).cast("bigint").alias("n_tokens"),
                          F.size(edits).alias("n_edits"),
                          edited_counts(F.when(F.size(edits) > 0, F.col("text")), F.col(tree), F.col(edits), tokenizer).alias(after)
                          ).select("doc_id", "n_tokens", "n_edits", F.col(f"{after}.n_tokens").alias("n_tokens_after"),
                                   F.col(f"{after}.n_encoded").alias("n_encoded"))
