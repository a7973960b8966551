"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from catalogscope.llm.contamination import find_contamination
from catalogscope.llm.divergence import source_divergence
from catalogscope.llm.html_text import extract_text
from catalogscope.llm.language_model import held_out, score_texts
from catalogscope.llm.licences import known_licences, scan_licences
from catalogscope.llm.lines import deduplicate_lines
from catalogscope.llm.near_duplicates import near_duplicates
from catalogscope.llm.phrases import collocations
from catalogscope.llm.pieces import decode_pieces, encode_pieces
from catalogscope.llm.quality import BASE, STANDARD, quality_ledger, rejected
from catalogscope.llm.token_counts import count_tokens
from catalogscope.llm.toxicity import score_toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def piece_model() -> str:
    """The SentencePiece model in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its piece ids and the text that they decode to."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return decode_pieces(encode_pieces(docs, piece_model()).drop("text"), piece_model())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of two-word shingles are at least 80 % alike."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=2, threshold=80)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens per document, and whether the tokens exceed a context of 4096."""
    return count_tokens(_table(spark, data_dir, "documents"), piece_model())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements per document with the verdicts of the base and the standard policy."""
    ledger = quality_ledger(_table(spark, data_dir, "documents"))
    return ledger.withColumns({"base_failed": rejected(BASE), "kept": ~rejected(STANDARD)})


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence texts and notices in the documents."""
    return scan_licences(_table(spark, data_dir, "documents"), known_licences(spark))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents without the lines that repeat an earlier one."""
    return deduplicate_lines(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity per document, learned from the labels that aren't held out."""
    return score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(_table(spark, data_dir, "documents"))


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that mark each of them."""
    return source_divergence(_table(spark, data_dir, "documents"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a model of six sevenths of the documents finds each document."""
    scores = score_texts(_table(spark, data_dir, "documents"), ~held_out("doc_id"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), *scores.columns[1:])
