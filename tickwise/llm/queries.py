"""Corpus jobs over a folder of tables: each applies one operator to a whole table.

The functions take the session and the tables folder and return a compact
digest of the operator's output, one row per document, piece or query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import quality_model, quality_rules
from tickwise.llm.encoding import tokenizer_file
from tickwise.llm.nearest_vectors import nearest_vectors
from tickwise.llm.ngram_join import ngram_join
from tickwise.llm.ngram_model import fit_ngram_model, score_texts
from tickwise.llm.packing import pack_sequences
from tickwise.llm.pair_bpe import round_trip_digests
from tickwise.llm.personal_data import KINDS, find_personal_data, span_count, span_list
from tickwise.llm.repeated_passages import without_repeats
from tickwise.llm.storage import stored
from tickwise.llm.token_counts import count_tokens
from tickwise.llm.token_files import read_token_files, write_token_files
from tickwise.session import scratch_path
from tickwise.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"


def id_remainder(divisor: int) -> Column:
    """crc32 of the document id as text, modulo ``divisor``; splits rows repeatably."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor, F.lit(-1))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document, the base verdict and the web policy's verdict."""
    ledger = quality_rules.rule_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.passes(quality_rules.BASE_POLICY)).alias("base_failed"),
        quality_rules.passes(quality_rules.WEB_POLICY).alias("kept"),
        "failed_rules",
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document by a model that never saw the held-out quarter."""
    features = stored(quality_model.quality_features(read_table(spark, tables_dir, "documents")), "quality-features")
    model = quality_model.fit_quality_model(
        features.where(id_remainder(4) != 2), read_table(spark, tables_dir, "labels")
    )
    return quality_model.score_quality(features, model).select(
        "doc_id",
        (id_remainder(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files, id 0 ending each, and lists them as read back."""
    shards = write_token_files(
        read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE), scratch_path(spark, "token-files")
    )
    return read_token_files(shards, with_ids=False)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, sources mixed evenly."""
    return pack_sequences(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE), with_ids=False)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def bpe_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_BPE))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies and number of links of every document, on five-word runs."""
    return ngram_join(read_table(spark, tables_dir, "documents"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a model that never saw the held-out tenth."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_ngram_model(docs.where(id_remainder(10) != 0))
    return score_texts(docs, model).select(
        "doc_id",
        (id_remainder(10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by format, and all spans as text."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [span_count(F.col("known"), kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(span_list(F.col("known")), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document, and what is left without the passages that stood earlier."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
