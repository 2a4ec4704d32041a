"""Pair each document with the next one and with an edited copy that borrows from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.operators.sequence import with_positions

# Ids that are ranked together; only one count per range is summed over all.
RANGE_IDS = 1 << 16


def next_documents(docs: DataFrame) -> DataFrame:
    """For each distinct document id (doc) the next lower one (next); the lowest is followed by the highest.

    Returns doc, next and need, a third of the document's length. `docs` has doc and n_chars.
    """
    ids = docs.groupBy("doc").agg(F.floor(F.max("n_chars") / 3).cast("int").alias("need"))
    ranked = with_positions(ids, unit_keys=[], order="doc", buckets=[F.floor(F.col("doc") / F.lit(RANGE_IDS))])
    before = F.when(F.col("pos") == 1, F.col("n_rows")).otherwise(F.col("pos") - 1)
    return ranked.select("doc", "need", before.alias("pos")).join(ranked.select("pos", F.col("doc").alias("next")), "pos").drop("pos")


def with_edited_text(docs: DataFrame, following: DataFrame) -> DataFrame:
    """Add `edited`: the text with its last third replaced by as much of the beginning of the next document.

    `docs` has doc and text. Of several texts under one id the first in order lends its beginning.
    """
    heads = docs.join(following.withColumnRenamed("doc", "to").withColumnRenamed("next", "doc"), "doc")
    heads = heads.groupBy("to").agg(F.min(F.expr("left(text, need)")).alias("head"))
    joined = docs.join(heads.withColumnRenamed("to", "doc"), "doc")
    size = F.length("text")
    return joined.select("doc", "text", F.concat(F.substring(F.col("text"), F.lit(1), size - F.floor(size / 3).cast("int")), "head").alias("edited"))
