"""Each operator over the tables of a data folder, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import byte_bpe, decontaminate, hash_ring, importance, line_dedup, near_sets, quality_cutoffs, simhash, token_blocks, toxicity
from strata.session import new_run_dir
from strata.sources.tables import read_table

SHARDS = 8
END_ID = 2


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return byte_bpe.round_trip_digests(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with how much of each."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn in proportion to their likeness to labelled good ones."""
    return importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; the shards' row counts differ by one at most."""
    text = F.col("text").cast("string")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("bigint").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
    )
    placed = hash_ring.assign_shards(rows, SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document, and whether the certified rules keep it."""
    return quality_cutoffs.judge(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def token_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to block files, read them back, and return each document's place and checksum."""
    path = f"{new_run_dir(spark, 'token-blocks')}/ids"
    token_blocks.write_token_blocks(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID, path)
    return token_blocks.read_token_digests(spark, path)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.toxicity_scores(docs, read_table(spark, data_dir, "labels"))
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= toxicity.REJECT_FROM).cast("int").alias("predicted"))


def shared_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document, how many go as shared with others, and a digest of what stays."""
    return line_dedup.line_report(read_table(spark, data_dir, "documents"))


def near_duplicate_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every document by the word pairs it shares with others, and which document of each class stays."""
    return near_sets.near_duplicate_sets(read_table(spark, data_dir, "documents"), shingle_words=2)
