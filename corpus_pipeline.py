"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet under
``spark.checkpoint.dir`` and read back as the next stage's ``docs``, so executor loss never
recomputes a completed stage. All stages except the last preserve the ``documents`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickboard.llm.frames import spread, materialize
from tickboard.llm.quality import filter_by_quality
from tickboard.llm.queries import packing_report
from tickboard.llm.repeated_passages import remove_repeated_passages
from tickboard.llm.secret_scan import redact_secrets
from tickboard.llm.simhash import SimHashSpec, drop_near_duplicates
from tickboard.sources.dataset import get_table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host."""
    return filter_by_quality(spread(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(
        spread(docs), SimHashSpec(shingle_words=4, max_distance=4)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 bytes or more that appear in an earlier document."""
    return remove_repeated_passages(spread(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder."""
    return redact_secrets(spread(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning one row per piece."""
    return packing_report(spread(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the dataset directory ``sf_dir``."""
    docs = spark.read.parquet(get_table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
