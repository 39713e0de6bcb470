"""Jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm import decontaminate, divergence, language, licenses, line_dedup, quality, segmentation, simhash
from ratecraft.llm import token_store, url_rules, warc


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages and reports what the archives hold of each."""
    return warc.archive_digests(_table(spark, data_dir, "pages"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that stand in an earlier place."""
    docs = _table(spark, data_dir, "documents")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "text", "removed_lines")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return quality.judge(_table(spark, data_dir, "documents"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and templates found in every document."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and verdict for every page's URL."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), url_rules.rule_table(spark))


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled SentencePiece segmentations of every document."""
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return segmentation.sample_segmentations(_table(spark, data_dir, "documents"), model)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes all documents into compressed token files and reports what the files hold of each."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    return token_store.stored_token_checksums(_table(spark, data_dir, "documents"), tokenizer)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return divergence.source_divergence(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the third of them marked as held out."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
