"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps, with the columns of
``docs``; the last one adds the token ids. ``run`` writes each stage's result to the shared checkpoint folder
before the next one reads it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogscope.llm.contamination import find_contamination
from catalogscope.llm.jobs import piece_model
from catalogscope.llm.lines import deduplicate_lines
from catalogscope.llm.near_duplicates import near_duplicates
from catalogscope.llm.pieces import encode_pieces
from catalogscope.llm.toxicity import score_toxicity
from catalogscope.session import fresh_shared_dir


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected; one without an id stays."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the nearest labelled examples show to be toxic."""
    return _without(docs, score_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).where("predicted = 1"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each group of near-duplicate lines, and drop the documents of which nothing is left."""
    lines = deduplicate_lines(docs)
    left = lines.where(r"n_lines_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return left.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the benchmark."""
    return _without(docs, find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("piece_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_shared_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
