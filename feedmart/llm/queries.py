"""The corpus operations applied to a folder of input tables.

Each function takes a session and the folder and returns its whole result. Tokenizer
files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import lines, mixing, neighbours, packing, quality, rules, simhash, surrogates, tokens, toxicity

GOOD_FROM = 0.3  # a document is taken for good from this probability on
TOXIC_FROM = 0.5
SOURCE_WEIGHTS = (3, 1, 2)
TEXT_SHARE = 1.5  # words in the mix by words in the sources
MOST_COPIES = 2
END_OF_DOCUMENT = 1
# Numbers of eight digits and more, and mail addresses; their parts are bounded, so that a long text without spaces takes linear time
LONG_NUMBER_OR_MAIL = r"[0-9]{8,}|[^\s@]{1,64}@[^\s@]{1,253}\.[A-Za-z]{1,63}"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, which no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """The quality model, learned without the held-out ids."""
    return quality.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of equal label with a cosine of at least 0.98: links and components."""
    return neighbours.near_duplicate_vectors(table(spark, folder, "embeddings"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that earlier ones hold: counts and a digest of the rest."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    kept = lines.drop_repeated_lines(docs, counts=("n_lines", "n_dropped"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is good, and the verdict."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    score = quality.quality_score(F.col("text"), quality_model(docs, table(spark, folder, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic, and the verdict; learned without the held-out ids."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles and the groups within four bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_counts_after_masking(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document before and after long numbers and mail addresses are masked."""
    return tokens.counts_after_replacing(table(spark, folder, "documents"), byte_tokenizer(), LONG_NUMBER_OR_MAIL, "[masked]")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and boilerplate verdict per document."""
    return rules.judge(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence holds which piece of which document."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), word_tokenizer(), END_OF_DOCUMENT)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    return mixing.mix(table(spark, folder, "documents"), SOURCE_WEIGHTS, TEXT_SHARE, MOST_COPIES)


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data.

    The key comes from the setting spark.feedmart.surrogate.key; without it, one that
    is drawn anew for this run, so that surrogates cannot be linked to those of other runs.
    """
    key = spark.conf.get("spark.feedmart.surrogate.key", None) or os.urandom(16).hex()
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, key, count_column="n_replaced")
