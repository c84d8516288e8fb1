"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask secrets, encode.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the stored tables. ``run`` writes every stage's result as Parquet
in the shared folder and reads it back, so a lost executor repeats no earlier
stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from puckframe.llm.byte_bpe import encode_documents
from puckframe.llm.credentials import mask_secrets
from puckframe.llm.prefix_join import linked_documents
from puckframe.llm.quality_rules import keep_good
from puckframe.llm.template_leaks import without_leaks
from puckframe.session import cut_lineage, read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed rules or lie far outside their language and source."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    copies = linked_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(cut_lineage(copies), "doc_id", "left_anti").select(*docs.columns)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind; all documents stay."""
    return mask_secrets(docs)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("secrets", secrets),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
