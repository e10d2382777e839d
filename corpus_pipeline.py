"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept
and the folder of the source tables. :func:`run` writes each stage's result to
the shared checkpoint folder and reads it back, so a lost executor costs at
most one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletale.llm.decontamination import decontaminate
from tabletale.llm.line_dedup import without_repeated_lines
from tabletale.llm.packing import packed_documents
from tabletale.llm.simhash import one_of_each_group
from tabletale.llm.toxicity import labelled_documents, without_toxic
from tabletale.session import ensure_checkpoint_dir


def _counted(documents: DataFrame) -> DataFrame:
    """``documents`` with ``n_chars`` as its text is now."""
    return documents.withColumn("n_chars", F.length("text").cast("long"))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score reaches 0.3; the models are fitted on the source tables' labels."""
    return without_toxic(docs, labelled_documents(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one occurrence of each repeated line; documents that lose all their text go."""
    kept = without_repeated_lines(docs)
    return _counted(kept.where("removed_lines = 0 or trim(text) != ''").drop("removed_lines"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of 3-word shingles are within 3 bits."""
    return one_of_each_group(docs, shingle_words=3, max_bits=3)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages of the benchmark; documents that mostly consist of them go."""
    return _counted(decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
