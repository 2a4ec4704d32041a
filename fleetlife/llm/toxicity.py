"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

A text is the set of its character n-grams. Each n-gram's feature value is the
log of how much more often it occurs in toxic than in other labelled texts, so
the logistic regression starts from what naive Bayes knows and only corrects it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.sampling import labelled_sample
from fleetlife.llm.textops import LOWER, limit_batches, mix64
from fleetlife.session import cut_lineage

SAMPLE_ROWS = 8_000
NGRAM_SIZES = (4, 5, 6)
HASH_BITS = 18
# An n-gram needs this much weight in the labelled texts, and a log-count ratio
# this far from 0, to be a feature; others say too little.
MIN_WEIGHT = 3.0
MIN_RATIO = 1.0
REGULARISATION = 1e-3
SPACES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed n-grams of a text's words, over UTF-8 bytes in lower case, and log(1 + count) of each."""
    words = (text or "").encode("utf-8", "replace").translate(SPACES).split()
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint64)
    hashed = []
    for n in NGRAM_SIZES:
        if len(data) >= n:
            gram = np.full(len(data) - n + 1, n, np.uint64)
            for i in range(n):
                gram = (gram << np.uint64(8)) | data[i : len(data) - n + 1 + i]
            hashed.append((mix64(gram) >> np.uint64(64 - HASH_BITS)).astype(np.int32))
    found, counts = np.unique(np.concatenate([np.zeros(0, np.int32), *hashed]), return_counts=True)
    return found, np.log1p(counts)


def log_count_ratios(sample: DataFrame) -> np.ndarray:
    """Per hashed n-gram the smoothed log-count ratio of toxic to other texts; 0 where it is too rare or even."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((2, 1 << HASH_BITS))
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                grams, weights = ngrams(text)
                found[int(label > 0), grams] += weights
        seen = np.flatnonzero(found.sum(axis=0))
        yield pd.DataFrame({"gram": seen, "other": found[0, seen], "toxic": found[1, seen]})

    totals = sample.mapInPandas(sums, "gram long, other double, toxic double").groupBy("gram").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    rows = totals.where(F.col("other") + F.col("toxic") >= MIN_WEIGHT).toPandas()  # one row per hash value at most
    ratios = np.zeros(1 << HASH_BITS)
    if len(rows):
        toxic, other = rows["toxic"].to_numpy() + 1, rows["other"].to_numpy() + 1
        ratios[rows["gram"].to_numpy()] = np.log(toxic / toxic.sum()) - np.log(other / other.sum())
        ratios[np.abs(ratios) < MIN_RATIO] = 0
    return ratios


def fit_toxicity(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Weights of the hashed n-grams and the intercept, from rows of text and label (0 or 1).

    With fewer than two classes the weights are 0 and the intercept says the only class.
    """

    sample = cut_lineage(labelled.select("text", "label"))
    classes = [r.label for r in sample.select("label").distinct().collect()]
    ratios = log_count_ratios(sample) if len(classes) == 2 else np.zeros(1 << HASH_BITS)
    used = np.flatnonzero(ratios)
    if not len(used):
        return ratios, 5.0 if classes == [1.0] else -5.0
    column = np.full(len(ratios), -1)
    column[used] = np.arange(len(used))

    @F.pandas_udf("columns array<int>, values array<double>")
    def scaled(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for grams, weights in map(ngrams, texts):
            known = column[grams] >= 0
            rows.append((column[grams[known]], ratios[grams[known]] * weights[known]))
        return pd.DataFrame(rows, columns=["columns", "values"])

    as_vector = F.udf(lambda row: SparseVector(len(used), row["columns"], row["values"]), VectorUDT())
    features = cut_lineage(sample.select(scaled("text").alias("scaled"), "label").select(as_vector("scaled").alias("features"), "label"))
    model = LogisticRegression(maxIter=60, regParam=REGULARISATION, standardization=False).fit(features)
    fitted = np.zeros(len(ratios))
    fitted[used] = ratios[used] * model.coefficients.toArray()
    return fitted, float(model.intercept)


def score_toxicity(docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Return the documents with `toxicity`, the probability (0 to 1) that a text is toxic.

    At most `sample_rows` rows of `labels` (doc_id, toxic) are learned, with the
    texts of `labelled_docs`. Whole texts are scored; null counts as empty, and
    an empty text gets the score of a text without any known n-gram.
    `toxicity` replaces a column of that name.
    """
    limit_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity(labelled_sample(labelled_docs, labels, "toxic", sample_rows)))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        weights, intercept = model.value
        logits = [intercept + weights[grams] @ counts for grams, counts in map(ngrams, texts)]
        return pd.Series(1 / (1 + np.exp(-np.clip(logits, -500, 500))), dtype="float64")

    return docs.withColumn("toxicity", score("text"))
