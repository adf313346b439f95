"""A document table made ready for language-model training, stage by stage.

Each stage takes (spark, docs, source_dir) and returns what it keeps. ``run`` writes
every stage's result as Parquet and reads it again for the next one, so a later stage
starts from stored rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from annalist.llm import exact_dedup, mixing, piece_codec, simhash, toxicity
from annalist.llm.common import read_table
from annalist.session import store_root


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go. One fold of three is never learned from, to measure it on."""
    return toxicity.without_toxic(docs, read_table(spark, source_dir, "labels"), fold=1, of=3)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of equal texts stays."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each component of near duplicates stays."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents are repeated or left out so that each source comes near its target."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """doc_id and token ids of every document in the mix."""
    return piece_codec.encoded(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the stored documents; their results lie in a new folder of the shared store."""
    docs = read_table(spark, source_dir, "documents")
    folder = f"{store_root(spark, source_dir)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
