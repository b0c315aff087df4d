"""Prepares a corpus for training: each stage reads what the stage before it wrote.

Documents of poor quality go first, then exact copies, near copies and
documents that hold benchmark items; what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicstream.llm import stages
from civicstream.llm.shared import materialise
from civicstream.sources.landed import read_table

STAGES = [
    ("quality", stages.keep_good),
    ("exact_copies", stages.keep_one_of_equal),
    ("near_copies", stages.keep_one_of_similar),
    ("benchmark", stages.keep_clean_of_benchmark),
    ("encode", stages.encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the encoded documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
