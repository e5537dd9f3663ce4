"""Prepare a corpus for training: filter, deduplicate, mask and encode the documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables folder) and returns the next
step's documents, which are written and read again in between, so a failure repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.byte_pairs import encode_documents, read_ranks
from stockyard.llm.decontamination import drop_contaminated
from stockyard.llm.near_duplicates import drop_near_duplicates
from stockyard.llm.personal_data import mask_personal_data
from stockyard.llm.toxicity import drop_toxic
from stockyard.session import new_work_dir
from stockyard.sources.files import load_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return drop_toxic(docs, load_table(spark, tables_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, load_table(spark, tables_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind; ``n_chars`` follows the new text."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each text as token ids, beside the bytes they decode to."""
    return encode_documents(docs, read_ranks())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("personal data", mask_private_data),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``; the result has doc_id, ids and decoded."""
    folder = new_work_dir(spark, "corpus")
    docs = load_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
