"""From raw documents to packed training sequences, stage by stage.

``run`` writes each stage's result to the shared job folder and hands it to the next, so a
lost executor or a stopped run costs one stage at most. All stages but the last return
documents with the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import lines, mixing, packing, quality, queries, rules, simhash
from feedmart.llm.common import free_name, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = queries.quality_model(docs, queries.table(spark, sf_dir, "labels"))
    score = free_name(docs, "_score")
    return docs.withColumn(score, quality.quality_score(F.col("text"), model)).where(F.col(score) >= queries.GOOD_FROM).drop(score)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which nothing is left."""
    had, left = (free_name(docs, x) for x in ("_n_lines", "_n_dropped"))
    kept = lines.drop_repeated_lines(docs, counts=(had, left))
    kept = kept.where((F.col(left) == 0) | (F.btrim("text", F.lit(rules.BLANKS)) != "")).drop(had, left)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest id of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by source weights, some of them twice."""
    return mixing.mixed_documents(docs, queries.SOURCE_WEIGHTS, queries.TEXT_SHARE, queries.MOST_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences."""
    return packing.pack(packing.token_pieces(docs, queries.word_tokenizer(), queries.END_OF_DOCUMENT))


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
