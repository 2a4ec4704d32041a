"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """The texts and labels of at most `rows` labelled documents, drawn in a fixed random order.

    Only the drawn ids are broadcast. Rows without an id or label are left out,
    and of repeated labels of a document the largest counts.
    """
    drawn = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")
