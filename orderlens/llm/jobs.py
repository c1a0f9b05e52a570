"""Jobs of (spark, source_dir) that apply the text operators to whole tables.

Each returns ids with counts and digests of what its operator made, so that two
runs can be compared without moving texts. Tokenizer files are looked for in
``tokenizer_dir``, by default the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    bpe,
    chat,
    chat_repair,
    credentials,
    decontaminate,
    jaccard_join,
    language,
    licenses,
    prefix_trie,
    quality,
    repeats,
    sharding,
    token_files,
)
from orderlens.llm.frames import bound_batches, materialise
from orderlens.runtime import output_dir

TOKENIZER = "byte_bpe_50k.json"


def _read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def removed_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur twice or more."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return repeats.remove_repeats(_read(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, by a model that has not seen a quarter of them."""
    docs = _read(spark, source_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(docs, model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and the share of its words."""
    return decontaminate.find_leaks(_read(spark, source_dir, "documents"), _read(spark, source_dir, "benchmark")).select(
        "doc_id", "item_id", "coverage", "item_words", F.size("tiles").alias("n_tiles")
    )


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Class of near duplicates and number of links of each document."""
    return jaccard_join.similarity_classes(_read(spark, source_dir, "documents"))


def token_round_trip(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of each document and the text that they decode to, as digests."""
    docs, file = _read(spark, source_dir, "documents"), tokenizer_file(tokenizer_dir)
    encoded = materialise(docs.select("doc_id", bpe.encode(docs, F.col("text"), file).alias("ids")), "ids")
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(encoded, F.col("ids"), file), 256).alias("decoded_sha256"),
    )


def token_file_rows(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, and sum up what the files hold."""
    path = output_dir(spark, "text/tokens")
    token_files.write_tokens(_read(spark, source_dir, "documents"), path, tokenizer_file(tokenizer_dir))
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back and sum up their turns and the text to learn from."""
    template = chat.Template()
    chats = chat.format_chats(conversations, template)
    read = chats.select(
        "conv_id",
        "valid",
        chat.formatted_text(F.col("segments")).alias("formatted"),
        F.array_join(chat.learned_texts(F.col("segments"), template), "").alias("learned"),
    ).withColumn("turns", chat.parse(F.col("formatted"), template))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Signals of each document, and whether it passes the base rules and the learned ones."""
    docs = _read(spark, source_dir, "documents")
    measured = materialise(quality.measure(docs, ["doc_id", "lang"]), "quality")
    labels = _read(spark, source_dir, "labels").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    labelled = measured.where(~failed).join(labels, "doc_id", "left")
    cutoffs = quality.safe_cutoffs(labelled, "lang", "good")
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & quality.passes(cutoffs, "lang")).alias("kept"),
    )


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in documents, with the word where each begins."""
    return licenses.find_licenses(_read(spark, source_dir, "documents"), licenses.notices(spark))


def shard_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to 16 shards of equal bytes, and list what each shard holds."""
    path = output_dir(spark, "text/shards")
    return sharding.write_shards(_read(spark, source_dir, "documents"), path).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repaired_chats(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``ids``, with a digest of what is left."""
    said = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    repaired = chat_repair.repair_chats(turns, ids)
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(said, "\n"), 256)).drop("repaired")


def shared_beginnings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Trie of the beginnings that the conversations in ``ids`` share, with the bytes that sharing saves."""
    return prefix_trie.prefix_trie(turns, ids).withColumnRenamed("saved_bytes", "saved_tokens").withColumn("depth", F.col("depth").cast("long"))


def credential_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of the credential parts in each document, telling ones also by themselves."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    telling = F.filter("spans", lambda s: ~s["weak"])
    counts = [count(kind) for kind in ("assign", "access", "hex")]
    found = credentials.find_credentials(_read(spark, source_dir, "documents"))
    return found.select("doc_id", *counts, F.sha2(listed(telling), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
