"""Raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents its predecessor kept and the tables
folder. ``run`` writes every stage's result to the shared folder and starts the
next from the files, so a stop or a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.encoding import tokenizer_file
from tickwise.llm.ngram_join import keep_one_of_each
from tickwise.llm.packing import pack_sequences
from tickwise.llm.personal_data import masked_texts
from tickwise.llm.quality_model import keep_likely_good
from tickwise.llm.quality_rules import keep_good
from tickwise.llm.storage import stored
from tickwise.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass every rule of the web policy."""
    return keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model fitted to the labelled ones takes for good."""
    return keep_likely_good(docs, read_table(spark, tables_dir, "labels"))


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return masked_texts(docs).withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of all documents placed in training sequences, with their token ids."""
    return pack_sequences(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
