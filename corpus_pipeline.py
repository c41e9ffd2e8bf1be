"""From raw documents to training tokens: judge, clean, deduplicate, mix and tokenize.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is written
and read again before the next one.  All stages but the last keep the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickwise.llm.common import read_table, stored
from clickwise.llm.line_dedup import without_boilerplate
from clickwise.llm.mixing import to_target_mix
from clickwise.llm.near_dedup import one_per_component
from clickwise.llm.pieces import to_tokens
from clickwise.llm.quality_rules import keep_good

STAGES = [
    ("quality rules", keep_good),
    ("line deduplication", without_boilerplate),
    ("near-duplicate removal", one_per_component),
    ("mixing to target weights", to_target_mix),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
