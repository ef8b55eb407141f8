"""From raw documents to training sequences, in five stages.

Each stage takes what the one before it kept. The first four return documents
with their original columns; the last returns the pieces of the sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import quality_classifier as quality
from souk.llm.decontamination import scanned
from souk.llm.frames import read_table, stored
from souk.llm.line_runs import without_repeated_runs
from souk.llm.packing import TOKENIZER, packed_pieces
from souk.llm.similar_documents import similar_groups


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.learn(docs, read_table(spark, sf_dir, "labels").where(~quality.held_out()))
    return quality.scored(docs, model).where(F.col("score") >= quality.THRESHOLD).select(*docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the line runs that an earlier one holds; those of which nothing is left go."""
    left = without_repeated_runs(docs).where("n_removed < n_lines or n_lines = 0")
    length = F.when(F.col("n_removed") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    copies = similar_groups(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    return scanned(docs, read_table(spark, sf_dir, "benchmark")).where("not contaminated").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in sequences of at most 2048 tokens."""
    return packed_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_deduplication", cut_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; what each one keeps is written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
