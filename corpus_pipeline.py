"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame that is written as
Parquet and read again as the next stage's ``docs``.  All but the last return the columns of
``documents``.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.mixing import by_turns, mix_sources
from foldwise.llm.near_duplicates import near_duplicate_groups
from foldwise.llm.packing import pack_documents
from foldwise.llm.quality import judge_documents, without_boilerplate
from foldwise.llm.secret_scan import without_secrets
from foldwise.session import build_session, ensure_checkpoint_dir


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, ``n_chars`` counted anew where there is one."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast("long"))
    return changed.select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the rules; take lines that a source repeats out of the others."""
    return _like(docs, without_boilerplate(judge_documents(docs).where("kept")))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicate_groups(docs, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials that are no published examples."""
    return _like(docs, without_secrets(docs))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    copies = mix_sources(docs, by_turns, 1.5).where("copies > 0").select("doc_id", F.col("copies").cast("int").alias("copies_"))
    return docs.join(copies, "doc_id").withColumn("copy_", F.explode(F.sequence(F.lit(1), "copies_"))).select(docs.columns)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the token ids of all documents out in sequences of 2048."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("secret scan", secret_scan),
    ("source mix", source_mix),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; what each returns is kept beside the checkpoints."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/stages-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
