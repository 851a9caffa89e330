"""Every corpus operator applied to the tables of a folder, with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.llm.fingerprints import fingerprint_documents
from nordlys.llm.lexical_search import search
from nordlys.llm.line_dedup import delete_repeated_lines
from nordlys.llm.mixing import count_words, mix_report
from nordlys.llm.packing import pack_documents
from nordlys.llm.quality import quality_report
from nordlys.llm.shingle_join import similar_documents
from nordlys.llm.token_counts import count_tokens
from nordlys.llm.token_files import read_token_files, write_token_files
from nordlys.llm.tokenizing import tokenizer_file
from nordlys.llm.toxicity import toxicity_report
from nordlys.llm.url_filter import Rule, url_verdict
from nordlys.llm.vector_search import nearest_vectors
from nordlys.sources.tables import fresh_dir, table_path

SITE_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score, verdict and offending sentences of every document."""
    return toxicity_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and verdict of every document."""
    return quality_report(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL, with the terms found in it."""
    pages = _table(spark, tables_dir, "pages").select("page_id", url_verdict("url", SITE_RULES).alias("found"))
    return pages.select("page_id", "found.*")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited copy and to the next document."""
    return fingerprint_documents(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth embedding."""
    rows = _table(spark, tables_dir, "embeddings")
    vectors = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, F.col("id") % 20 == 0)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of 150 % of all words takes of every document."""
    docs = _table(spark, tables_dir, "documents")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    return mix_report(sized)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces packed into sequences of 4,096 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and checksum of every document, read back from newly written token files."""
    path = fresh_dir(spark, "llm", "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path, with_ids=False)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the line runs of 50 words or more that an earlier document has."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return delete_repeated_lines(docs).select("doc_id", "deleted_lines", "text")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle set size and group of every document, linked at 85 % common 4-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"), words=4, percent=85)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes 512 tokens."""
    return count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)
