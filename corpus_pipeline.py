"""Turns raw documents into packed training sequences, stage by stage.

Every stage takes the documents that the stage before it kept and returns those that go
on, with the same columns; the last one returns token pieces and their place in the
training sequences. Each result is written as Parquet and read again, so a failed run
repeats one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.llm.line_dedup import delete_repeated_lines
from nordlys.llm.mixing import count_words, mix_sources, shuffle_shards
from nordlys.llm.packing import pack_documents
from nordlys.llm.shingle_join import similar_documents
from nordlys.llm.staging import Workspace, free_name
from nordlys.llm.tokenizing import tokenizer_file
from nordlys.llm.toxicity import drop_toxic, train_toxicity
from nordlys.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7; the model learns from the labels table."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return drop_toxic(docs, train_toxicity(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the runs of 50 or more words that an earlier one has; a document
    of which nothing is left goes, and n_chars follows the text."""
    deleted = free_name(docs, "deleted")
    shorter = delete_repeated_lines(docs, into=deleted)
    changed = F.col(deleted) > 0
    return (
        shorter.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates (80 % common 5-word shingles): the first
    in the table. Rows are told apart by their place there, so documents that share a doc_id,
    or have none, are judged by their texts alone. Documents without words stay."""
    row = free_name(docs, "row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    groups = similar_documents(numbered.select(F.col(row).alias("doc_id"), "text"))
    copies = groups.where("component_id != doc_id").select(F.col("doc_id").alias(row))
    return numbered.join(copies, row, "left_anti").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents mixed to target weights of their sources, in shuffled shards; a document
    that the mix takes twice stands twice."""
    return shuffle_shards(mix_sources(docs, count_words(F.col("text")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents, packed into sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed sequences."""
    space = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, tables_dir), name)
    return docs
