"""Turns a raw document table into token ids for training.

``STAGES`` lists the steps. Each takes (spark, docs, source_dir) and returns the
next step's documents, so that a caller can write each result and go on from it
after a stop. ``run`` applies all of them to ``documents`` of a source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, decontaminate, jaccard_join, jobs, language, repeats
from orderlens.llm.frames import bound_batches, materialise

#: Least language score of a document that stays.
MIN_LANGUAGE_SCORE = 0.5
#: Least length of a repeated passage that goes: over 50 words.
MIN_REPEATED_WORDS = 51
#: Pieces of text whose token ids a worker remembers. Its memory also serves the other stages.
REMEMBERED_PIECES = 50_000


def known_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the labels teach; those without letters or between languages go."""
    bound_batches(spark)
    found = language.identify(docs, language.train(docs), F.col("text"))
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= MIN_LANGUAGE_SCORE))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The first document of each class of near duplicates."""
    return jaccard_join.one_of_each_class(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; those with nothing else go."""
    cut = repeats.remove_repeats(docs, keep_first=True, min_words=MIN_REPEATED_WORDS)
    kept = cut.where("n_bytes = 0 OR length(kept) > 0").withColumn("text", F.col("kept").cast("string"))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document, and the text read back from them."""
    file = jobs.tokenizer_file()
    ids = bpe.encode(docs, F.col("text"), file, REMEMBERED_PIECES).alias("ids")
    encoded = materialise(docs.select("doc_id", "lang", "source", ids), "ids")  # one Python worker a task at a time
    return encoded.withColumn("text", bpe.decode(encoded, F.col("ids"), file))


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("suffix-array deduplication", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("byte-pair encoding", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
