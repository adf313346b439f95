"""Folds and bounded training samples of labelled documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(fold: int, of: int) -> Column:
    """Whether a document belongs to one of ``of`` folds, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % of == fold


def training_sample(docs: DataFrame, labels: DataFrame, label: str, fold: int, of: int, most: tuple[int, int]) -> DataFrame:
    """label and text of labelled documents outside the held-out fold, at most ``most`` of class 0 and of class 1.

    The sample is drawn from the narrow label table, by a hash of the id, so it is the
    same in every run, and its texts are found by a broadcast of that many ids.
    Labels other than 0 and 1 are left out.
    """
    known = labels.filter(~in_fold(fold, of)).select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
    drawn = [known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most[c]) for c in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(reduce(DataFrame.unionByName, drawn)), "doc_id").select("label", "text")
