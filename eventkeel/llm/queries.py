"""Queries over a folder of tables: each applies one operator to a whole table and returns its full result."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeel.llm.bpe import round_trip
from eventkeel.llm.exact_dedup import exact_groups
from eventkeel.llm.language_id import identify_languages
from eventkeel.llm.mixing import mix_sources
from eventkeel.llm.near_dedup import near_groups
from eventkeel.llm.passage_dedup import remove_repeated_passages
from eventkeel.llm.simhash import simhash_groups
from eventkeel.llm.suffix_dedup import remove_repeated_strings
from eventkeel.llm.toxicity import score_toxicity, train_toxicity
from eventkeel.llm.url_filter import judge_urls, read_host_list
from eventkeel.llm.vector_search import nearest_vectors
from eventkeel.llm.whitening import fit_whitening, whiten
from eventkeel.sources.tables import read_table

ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")
BLOCKED_HOSTS = Path(__file__).with_name("blocked_hosts.txt")


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    judged = judge_urls(read_table(spark, data_dir, "pages"), ALLOWED_URLS, BLOCKED_URLS, read_host_list(BLOCKED_HOSTS))
    return judged.withColumnRenamed("id", "page_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the documents is held out of the training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = train_toxicity(docs, read_table(spark, data_dir, "labels"), ~held_out)
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words that occur elsewhere, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), 35).withColumnRenamed("id", "doc_id").drop("kept_text")


def strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat 50-byte strings of earlier documents, and a digest of the rest."""
    return remove_repeated_strings(read_table(spark, data_dir, "documents"), 50).withColumnRenamed("id", "doc_id").drop("kept")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's tokens and of the text decoded from them."""
    return round_trip(read_table(spark, data_dir, "documents"), tokenizer_file()).withColumnRenamed("id", "doc_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of equal texts, of which the newest document stays."""
    return exact_groups(read_table(spark, data_dir, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near-duplicates by three-word shingles at a similarity of 0.85."""
    return near_groups(read_table(spark, data_dir, "documents"), 3, 85).withColumnRenamed("id", "doc_id")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector id."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of sources weighted 1, 2, 3 in turn."""
    return mix_sources(read_table(spark, data_dir, "documents"), (1, 2, 3), 3).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each page, learned from the documents' languages."""
    return identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents")).withColumnRenamed("id", "page_id")


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint of three-word shingles and its group of fingerprints within three bits."""
    return simhash_groups(read_table(spark, data_dir, "documents"), 3, 3).withColumnRenamed("id", "doc_id")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector along the four directions of greatest variance, one row per direction."""
    vectors = read_table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors, count=4)
    rows = whiten(vectors, model).select(F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]) if model else F.array()
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("bigint").alias("n"), "deviation", "whitened",
                       F.get(shares.cast("array<double>"), F.col("at")).alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))
