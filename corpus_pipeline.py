"""Prepare a corpus for training: from raw documents to token ids.

The stages run in order; each works on all that the one before it kept. Documents have
the columns ``doc_id, text, lang, source, n_chars``, and every stage but the last returns
them. Between stages the documents are written as Parquet and read again, so a lost
executor repeats part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import stages
from marketlake.sources.tables import read_table, scratch_path

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("simhash_dedup", stages.drop_near_copies),
    ("decontamination", stages.drop_benchmark_leaks),
    ("personal_data", stages.redact_personal_data),
    ("piece_encoding", stages.encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs all stages over the ``documents`` of a folder of tables and returns the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
