"""From raw documents to token ids, in stages that each write a table for the next.

Toxic documents go, then exact copies, then near copies; sources are mixed to their target
weights; the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventkeel.llm.bpe import encode_texts
from eventkeel.llm.exact_dedup import drop_copies
from eventkeel.llm.mixing import apply_mix
from eventkeel.llm.near_dedup import drop_near_copies
from eventkeel.llm.queries import tokenizer_file
from eventkeel.llm.tables import stored
from eventkeel.llm.toxicity import drop_toxic
from eventkeel.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on the folder's labels scores as toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with equal texts, keep the one with the smallest id."""
    return drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 0.8 or more of its five-word shingles."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target."""
    return apply_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the mixed documents: ``doc_id`` and ``token_ids``."""
    return encode_texts(docs, tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
