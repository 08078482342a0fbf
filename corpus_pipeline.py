"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote, decides over all of it and writes
its own table, so a failed run can be followed from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkgate.llm.common import read_table, stored
from sparkgate.llm.mixing import mixed_documents
from sparkgate.llm.near_duplicates import distinct_documents
from sparkgate.llm.packing import packed_documents
from sparkgate.llm.quality import good_documents
from sparkgate.llm.secrets import redacted_documents

#: Name and function of each stage; a function takes (spark, docs, data_dir).
STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("secrets", redacted_documents),
    ("mixing", mixed_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
