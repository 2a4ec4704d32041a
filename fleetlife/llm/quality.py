"""Document quality by hierarchical empirical Bayes.

A classifier reads each document; what it finds is evidence, not yet a verdict.
The documents of a path are a sample of what the path publishes, and the paths
of a host of what the host publishes, so each level's share of good documents
is a posterior that starts from the level above: sparse sites stay near the
global share, rich ones speak for themselves. A document's score joins its own
evidence with the prior of its path.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.sampling import labelled_sample
from fleetlife.llm.textops import limit_batches
from fleetlife.session import cut_lineage, new_work_dir
from fleetlife.sources.stores import write_and_read

SAMPLE_ROWS = 10_000
# Documents that the level above counts for in a posterior.
PRIOR_DOCS = 20.0
# Words over which the share of different words is taken, so that it does not fall with length.
STRETCH = 64

KINDS = np.zeros(256, np.uint8)
KINDS[[b for b in range(0x80) if chr(b).isupper()]] = 1
KINDS[[b for b in range(0x80) if chr(b).isdigit()]] = 2
KINDS[list(b".,;:?'\"()-")] = 3
KINDS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b not in b".,;:?'\"()-"]] = 4
KINDS[list(b" \t\n\r\v\f")] = 5


def features(text: str | None) -> list[float]:
    """Shares of upper case, digits, punctuation, symbols and space among the bytes, and what share of words repeats nearby."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * 7
    shares = np.bincount(KINDS[np.frombuffer(data, np.uint8)], minlength=6)[1:] / len(data)
    words = data.split()
    repeats = sum(len(part) - len(set(part)) for part in (words[i : i + STRETCH] for i in range(0, len(words), STRETCH)))
    return [*np.minimum(shares * 10, 5.0).tolist(), repeats / max(1, len(words)), 1 / (1 + len(words))]


def logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
    return F.log(p / (1 - p))


def fit_evidence(sample: DataFrame):
    """A function from text to the log of how much likelier the text is among good documents than among bad ones."""

    @F.pandas_udf("array<double>")
    def as_features(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    rows = cut_lineage(sample.select(array_to_vector(as_features("text")).alias("features"), "label"))
    good, n = rows.agg(F.sum("label"), F.count("label")).first()
    if not n or good in (0, n):
        weights, intercept = np.zeros(7), 0.0
    else:
        model = LogisticRegression(regParam=1e-4, maxIter=100).fit(rows)
        weights, intercept = model.coefficients.toArray(), model.intercept - np.log(good / (n - good))
    share = (good or 0) / n if n else 0.5

    @F.pandas_udf("double")
    def evidence(texts: pd.Series) -> pd.Series:
        return pd.Series([float(np.dot(features(t), weights) + intercept) for t in texts])

    return evidence, share


def site_priors(scored: DataFrame, share: float, prior_docs: float) -> DataFrame:
    """The posterior share of good documents by host and path.

    `scored` has host, path, docs and good (the sum of probabilities), summed by
    path already. A host's posterior starts from the global share and a path's
    from its host's, each worth `prior_docs` documents.
    """
    shrunk = lambda good, docs, prior: (good + prior_docs * prior) / (docs + prior_docs)
    hosts = scored.groupBy("host").agg(F.sum("good").alias("host_good"), F.sum("docs").alias("host_docs"))
    joined = scored.alias("p").join(hosts.alias("h"), F.expr("p.host <=> h.host"))
    host_share = shrunk(F.col("host_good"), F.col("host_docs"), F.lit(share))
    return joined.select("p.host", "path", host_share.alias("host_share"), shrunk(F.col("good"), F.col("docs"), host_share).alias("path_share"))


def judge_quality(
    docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame, host: Column, path: Column,
    sample_rows: int = SAMPLE_ROWS, prior_docs: float = PRIOR_DOCS, threshold: float = 0.5,
) -> DataFrame:
    """Return the documents with `judged`, a struct of score, evidence, host_share, path_share and kept.

    At most `sample_rows` rows of `labels` (doc_id, quality) are learned; the
    posteriors of hosts and paths are sums over all documents. Documents without
    host or path form a site of their own. Null texts count as empty. Without
    labels of both kinds the evidence is 0 and the sites decide. A document is
    kept if its score is at least `threshold`. `judged` replaces a column of
    that name.
    """
    limit_batches(docs.sparkSession)
    evidence, share = fit_evidence(labelled_sample(labelled_docs, labels, "quality", sample_rows))
    columns = [c for c in docs.columns if c != "judged"]
    read = docs.select(F.struct(*columns).alias("doc"), host.alias("host"), path.alias("path"), evidence("text").alias("evidence"))
    good = 1 / (1 + F.exp(-(F.col("evidence") + logit(F.lit(share)))))
    sums = read.groupBy("host", "path").agg(F.sum(good).alias("good"), F.count(F.lit(1)).alias("docs"))
    # One row per path; Spark broadcasts the table if its file is small enough.
    sites = write_and_read(site_priors(cut_lineage(sums), share, prior_docs), new_work_dir(docs.sparkSession, "quality-sites"))
    judged = read.alias("d").join(sites.alias("s"), F.expr("d.host <=> s.host and d.path <=> s.path"))
    score = 1 / (1 + F.exp(-(F.col("evidence") + logit(F.col("path_share")))))
    fields = [score.alias("score"), "evidence", "host_share", "path_share", (score >= threshold).alias("kept")]
    return judged.select("doc.*", F.struct(*fields).alias("judged"))
