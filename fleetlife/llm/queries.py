"""Corpus jobs over the tables documents, pages, labels and benchmark.

Each function reads the tables in a folder, applies one corpus operator to the
whole table and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.llm import decontamination, edited_texts, fingerprints, jaccard_join, language_id, line_dedup, mixing, near_dedup, quality, substring_dedup, tokenizer_alignment, toxicity, url_filter
from fleetlife.llm.textops import doc_order
from fleetlife.session import cut_lineage, new_work_dir
from fleetlife.sources.stores import write_and_read
from fleetlife.sources.tables import load

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def held_out(parts: int, part: int):
    """Whether a document belongs to the part of the corpus that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 3, 1, 2 in turn."""
    return mixing.mix_sources(load(spark, tables_dir, "documents").select("doc_id", "source", "text")).select(
        "doc_id", "source", "mix.size", "mix.source_size", "mix.target", "mix.taken", "mix.epochs"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = load(spark, tables_dir, "documents")
    known = docs.where(~held_out(4, 2)).select("doc_id", "text", "lang")
    found = language_id.identify_language(docs.select("doc_id", "text"), known)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labels."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    labels = load(spark, tables_dir, "labels").where(~held_out(5, 0))
    scored = toxicity.score_toxicity(docs, docs, labels)
    return scored.select("doc_id", held_out(5, 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is good enough to keep. A source is a host, its languages are the host's paths."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    judged = quality.judge_quality(docs, docs, load(spark, tables_dir, "labels"), F.col("source"), F.col("lang"))
    return judged.select("doc_id", "source", "lang", "judged.*")


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL may be crawled."""
    pages = load(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, rules=URL_RULES).select("page_id", "judged.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark items."""
    found = decontamination.find_benchmark_passages(load(spark, tables_dir, "documents").select("doc_id", "text"), load(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "leaks.n_words", "leaks.n_hit", F.size("leaks.items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "leaks.items"), 256).alias("items_sha256"), "leaks.contaminated",
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of each group stays."""
    return near_dedup.group_near_duplicates(load(spark, tables_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are connected by a similarity of four fifths or more."""
    return jaccard_join.join_similar(load(spark, tables_dir, "documents").select("doc_id", "text"))


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer align in every document.

    Their files lie in the folder `tokenizers`, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return tokenizer_alignment.align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def unrepeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and which documents keep them."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return substring_dedup.remove_repeated_passages(docs).select("doc_id", "text", "repeats.*")


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, up to two edits."""
    docs = load(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("doc_id", "text", "lines.*")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document's are."""
    docs = load(spark, tables_dir, "documents").select("doc_id", doc_order().alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    following = cut_lineage(edited_texts.next_documents(docs.select("doc", F.length("text").alias("n_chars"))))
    edited = edited_texts.with_edited_text(docs.select("doc", "text"), following)
    both = edited.select("doc", F.posexplode(F.array("text", "edited")).alias("copy", "text"))
    drawn = fingerprints.fingerprint_texts(both, ["doc", "copy"])
    sides = drawn.groupBy("doc").agg(F.max(F.when(F.col("copy") == 0, F.col("samples"))).alias("own"), F.max(F.when(F.col("copy") == 1, F.col("samples"))).alias("changed"))
    digests = edited.select("doc", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    # One plan for both, so that the texts are exchanged once.
    signed = write_and_read(digests.join(sides, "doc", "left"), new_work_dir(spark, "fingerprints"))
    others = following.select("doc", "next").join(signed.groupBy(F.col("doc").alias("next")).agg(F.min("own").alias("other")), "next").drop("next")
    joined = signed.join(others, "doc", "left")
    return joined.select(
        F.when(F.col("doc") < 2**63 - 1, F.col("doc")).alias("doc_id"), "n_chars", "edited_sha256",
        fingerprints.as_text(F.col("own")).alias("fingerprint"), fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"), fingerprints.likeness(F.col("own"), F.col("other")).alias("near_next"),
    )
