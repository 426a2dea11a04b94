"""Quality rules for documents: plain counts, and lines that a host repeats on many pages.

A line that more than a small share of a host's documents hold, or very many of
them, is that host's boilerplate and removed. A document that keeps too little is rejected.
Everything is a DataFrame expression; lines are compared by hash.

Few documents hold a frequent line, and only these have to meet the lines to remove. A bitmap
of fixed size tells them from the others, which therefore never leave the task that reads them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.llm.common import stored

BLANKS = " \t\n\x0b\f\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
WINDOW_WORDS = 8
MAX_LINE_SHARE = 0.01
MIN_LINE_DOCUMENTS = 10
MANY_LINE_DOCUMENTS = 1000
MIN_LEFT_SHARE = 0.3
_BITMAP_BITS = 4096 * 8  # of each bitmap that bitmap_construct_agg makes
_BITMAPS = 1024  # 4 MB together


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _lines(text: Column) -> Column:
    """The lines that hold more than blanks."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def _covered(places: Column) -> Column:
    """How many words the windows beginning at the sorted ``places`` cover together."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    return F.aggregate(places, start, lambda seen, at: F.struct(
        (at + WINDOW_WORDS).alias("end"), (seen["words"] + at + WINDOW_WORDS - F.greatest(seen["end"], at)).alias("words")),
        lambda seen: seen["words"])


def document_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` in a table by n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of characters other than ASCII blanks. ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` the words in runs of eight
    that occur at least twice. A null text has no words.
    """
    text, rest = F.coalesce("text", F.lit("")), [c for c in docs.columns if c != "text"]
    inner = F.btrim(text, F.lit(BLANKS))
    words = docs.select(*rest, F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, _BLANK_RUN)).alias("words"),
                        F.length(_without(text, BLANKS)).cast("bigint").alias("word_chars"),
                        (F.length(text) - F.length(_without(text, _SYMBOLS))).cast("bigint").alias("n_symbols"),
                        _lines(text).alias("lines"))
    words = words.select(*rest, "words", F.size("words").cast("bigint").alias("n_words"), "word_chars", "n_symbols",
                         (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"))
    # each window by hash, with its place; equal windows become neighbours when sorted
    windows = words.withColumn("windows", F.when(F.col("n_words") > WINDOW_WORDS, F.transform(
        F.sequence(F.lit(1), F.size("words") - WINDOW_WORDS + 1),
        lambda i: F.xxhash64(F.slice("words", i, WINDOW_WORDS))))).drop("words")
    found = windows.withColumn("placed", F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))).drop("windows")
    equal = F.zip_with("placed", F.slice("placed", F.lit(2), F.greatest(F.size("placed"), F.lit(1))),
                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    places = F.array_sort(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
    return found.withColumn("n_repeat_words", F.coalesce(_covered(places), F.lit(0)).cast("bigint")).drop("placed")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def _line_chars(text: Column) -> Column:
    """How many characters the lines that hold more than blanks have."""
    return F.aggregate(_lines(text), F.lit(0).cast("bigint"), lambda seen, line: seen + F.length(line))


def frequent_lines(docs: DataFrame, max_share: float = MAX_LINE_SHARE, min_documents: int = MIN_LINE_DOCUMENTS,
                   many_documents: int = MANY_LINE_DOCUMENTS) -> DataFrame:
    """(text_key, frequent): hashes of the lines in documents of (host, text_key, text) that are frequent on their host.

    A line is frequent if more than ``min_documents`` and more than ``max_share`` of the host's
    documents hold it, compared without outer blanks and in lower case; however large
    the host is, more than ``many_documents`` are enough. Texts without such lines are left out.
    """
    held = F.array_distinct(F.transform(_lines(F.col("text")), _line_hash))
    lines = docs.select("host", "text_key", F.explode(held).alias("line")).groupBy("host", "text_key", "line").agg(
        F.count(F.lit(1)).alias("copies"))  # documents of one text, which hold the same lines
    lines = stored(lines, "line-hashes")
    hosts = docs.groupBy("host").agg(F.count(F.lit(1)).alias("host_documents"))
    documents = F.col("documents")
    frequent = lines.groupBy("host", "line").agg(F.sum("copies").alias("documents")).where(documents > min_documents).join(
        hosts, "host").where((documents > max_share * F.col("host_documents")) | (documents > many_documents)).select("host", "line")
    # distinct in (host, line): the join adds no rows
    return lines.join(stored(frequent, "frequent-lines"), ["host", "line"]).groupBy("text_key").agg(F.collect_list("line").alias("frequent"))


def _place(key: Column) -> Column:
    """Where a key's bit stands, counted from 1 as the bitmap functions do."""
    return F.pmod(key, F.lit(_BITMAPS * _BITMAP_BITS)) + 1


def key_bitmaps(keys: DataFrame) -> DataFrame:
    """One row with ``bitmaps``, an array of bitmaps in which the bits of the keys in the only column are set."""
    place = _place(F.col(keys.columns[0]))
    some = keys.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    every = keys.sparkSession.range(1, _BITMAPS + 1).withColumnRenamed("id", "at").join(some, "at", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("at", F.coalesce("bits", F.lit(b"")).alias("bits")))),
                                 lambda x: x["bits"]).alias("bitmaps"))


def may_hold(bitmaps: Column, key: Column) -> Column:
    """False for nearly all keys that are not in the bitmaps, true for all that are."""
    place = _place(key)
    bit = F.bitmap_bit_position(place)
    byte = F.substr(F.get(bitmaps, F.bitmap_bucket_number(place).cast("int") - 1), (F.floor(bit / 8) + 1).cast("int"), F.lit(1))
    number = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.when(F.length(byte) == 1, F.getbit(number, (bit % 8).cast("int")) == 1).otherwise(False)


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source",
          many_documents: int = MANY_LINE_DOCUMENTS, min_left: float = MIN_LEFT_SHARE) -> DataFrame:
    """Counts, verdict and ``text`` without its host's frequent lines, per row of ``docs``.

    The counts are those of the whole text. ``base_failed``: under 20 words, or over 30 % of
    them in repeated runs. ``kept``: not so, and at least ``min_left`` of the characters are
    left in ``text``. Rows without a host form a host of their own; ids may repeat or be
    null, as nothing is joined by them.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(host_column).alias("host"), F.col(text_column).alias("text"),
                       F.xxhash64(host_column, text_column).alias("text_key"))
    frequent = stored(frequent_lines(rows.where("text is not null"), many_documents=many_documents), "frequent-lines-by-text")
    bitmaps = stored(key_bitmaps(frequent.select("text_key")), "texts-with-frequent-lines").scalar()
    marked = may_hold(bitmaps, F.col("text_key"))
    rows = rows.drop("host")
    met = rows.where(marked).join(frequent, "text_key", "left")
    others = rows.where(~marked).withColumn("frequent", F.lit(None).cast("array<bigint>"))
    return _judged(others, min_left).unionByName(_judged(met, min_left))


def _judged(rows: DataFrame, min_left: float) -> DataFrame:
    """The result of ``judge`` for rows with the lines to remove, or null, in ``frequent``."""
    counts = document_counts(rows.withColumn("whole", F.col("text")))
    rest = F.array_join(F.filter(F.split("whole", "\n", -1), lambda line: ~F.array_contains("frequent", _line_hash(line))), "\n")
    cleaned = counts.withColumn("text", F.when(F.col("frequent").isNull(), F.col("whole")).otherwise(rest))
    depleted = F.col("frequent").isNotNull() & (_line_chars(F.col("text")) < min_left * _line_chars(F.col("whole")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return cleaned.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          failed.alias("base_failed"), (~failed & ~depleted).alias("kept"), "text")
