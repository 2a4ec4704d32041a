"""Near-duplicate documents by circulant MinHash.

Two random permutations replace the hundreds of a usual MinHash: the first
scatters a document's shingles, the second, shifted circularly by one place
each time, gives every coordinate of the signature. Documents that agree in a
band of coordinates share a bucket; the exact Jaccard similarity of their full
shingle sets decides.

Equal shingle sets are one class from the start, so copies cost nothing later.
A bucket of n documents is not expanded into its n * n pairs: it is compared
where its sets lie, and returns one link for each two groups that meet, at most
n - 1 in all. A large bucket is first compared with one of its members; only
what is not similar to that meets the others, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.components import connected_components
from fleetlife.llm.repeats import deal_into_blocks, dealt_groups, probably_among
from fleetlife.llm.shingles import shingle_hashes
from fleetlife.llm.textops import limit_batches, mix64
from fleetlife.session import cut_lineage, new_work_dir
from fleetlife.sources.stores import write_and_read

SIMILARITY = 0.75
# A pair with a similarity of 0.75 shares a band with a chance of 1 - 2e-5.
BANDS, ROWS = 40, 5
UNIVERSE_BITS = 20
# A document with more shingles takes up more than one place among those compared at a time.
USUAL_SHINGLES = 1_000


@lru_cache(maxsize=1)
def permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and one row per place with the shifted values of the second."""
    random, size = np.random.default_rng(2024), 1 << UNIVERSE_BITS
    scatter, values = random.permutation(size), random.permutation(size).astype(np.int32)
    length = BANDS * ROWS
    return scatter, np.lib.stride_tricks.sliding_window_view(np.append(values, values[: length - 1]), length)


def signature(shingles: np.ndarray) -> np.ndarray:
    scatter, shifted = permutations()
    places = scatter[(shingles >> np.uint64(64 - UNIVERSE_BITS)).astype(np.int64)]
    return np.min([shifted[places[i : i + 4096]].min(axis=0) for i in range(0, len(places), 4096)], axis=0)


def band_keys(values: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in values.reshape(BANDS, ROWS).T:
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + column.astype(np.uint64))
    return keys.view(np.int64)


def sign(texts: pd.Series) -> pd.DataFrame:
    """Size and digest of each text's shingle set, and its band keys."""
    rows = []
    for shingles in map(shingle_hashes, texts):
        known = len(shingles) > 0
        rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()) if known else None, band_keys(signature(shingles)) if known else None))
    return pd.DataFrame(rows, columns=["n", "digest", "bands"])


def shingle_sets(texts: pd.Series) -> pd.Series:
    return pd.Series([shingle_hashes(t).tobytes() for t in texts])


def links(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """Links that connect whatever members of a bucket are similar enough, directly or through others.

    Members of the same block (where there are two) meet in a group of their own.
    Those similar to the first member are linked by that and not compared again.
    """
    apart, sizes = blocks.min() != blocks.max(), np.array([len(s) for s in sets])
    shared = np.add.reduceat(np.isin(np.concatenate(sets), sets[0]), np.append(0, np.cumsum(sizes)[:-1]), dtype=np.int64)
    with_first = (shared >= similarity * (sizes + sizes[0] - shared)) & ~(apart & (blocks == blocks[0]))
    with_first[0] = True
    for i in np.flatnonzero(with_first)[1:]:
        yield int(ids[i]), int(ids[0])
    if len(ids) == 2 or with_first.all():
        return

    order, known = np.argsort(~with_first, kind="stable"), int(with_first.sum())
    ids, blocks, sizes, sets = ids[order], blocks[order], sizes[order], [sets[i] for i in order]
    starts = np.append(0, np.cumsum(sizes)[:-1])
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    own, group = np.zeros(values.max() + 1, bool), np.maximum(np.arange(len(ids)) - known + 1, 0)
    for i in range(known, len(ids)):
        mine = values[starts[i] : starts[i] + sizes[i]]
        own[mine] = True
        shared = np.add.reduceat(own[values[: starts[i]]], starts[:i], dtype=np.int64)
        own[mine] = False
        similar = (shared >= similarity * (sizes[:i] + sizes[i] - shared)) & ~(apart & (blocks[:i] == blocks[i]))
        for other in np.unique(group[:i][similar]):
            if other != group[i]:
                yield int(ids[i]), int(ids[:i][similar & (group[:i] == other)][0])
                group[group == other] = group[i]


def linked_members(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between the members of each bucket; `buckets` has key, id and n (size of the set), `sets` id and shingles."""

    @F.pandas_udf("boolean")
    def similar(sets: pd.Series, others: pd.Series) -> pd.Series:
        def one(a: bytes, b: bytes) -> bool:
            if a == b:
                return True
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(a, b, assume_unique=True))
            return shared >= similarity * (len(a) + len(b) - shared)

        return pd.Series([one(a, b) for a, b in zip(sets, others)], dtype=bool)

    dealt, with_first = deal_into_blocks(buckets, sets, "shingles", similar, weight=F.greatest(F.lit(1.0), F.col("n") / USUAL_SHINGLES))
    grouped = dealt.join(sets, "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in dealt_groups(batches):
            found = list(links(group["id"], group["own"], [np.frombuffer(s, np.uint64) for s in group["shingles"]], similarity))
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    return grouped.mapInPandas(compare, "a long, b long").union(with_first).distinct()


def group_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every document.

    Documents are linked if the Jaccard similarity of their sets of five-word
    shingles is at least `similarity`; component_id is the smallest doc_id that
    a document is connected to, and the document that has it is kept. Null texts
    and texts without words are linked with nothing. A document without an id
    cannot be named as a copy: it is its own component (null) and kept. Rows
    that share a doc_id are one document in the result of a link, and each row
    is returned. Other columns are not read.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    signed = write_and_read(docs.select("doc_id", F.pandas_udf(sign, "n long, digest binary, bands array<long>")("text").alias("s")).select("doc_id", "s.*"), new_work_dir(spark, "signatures"))
    named = signed.where("doc_id is not null and n > 0")
    # One document of each class of equal sets goes on, with its bands.
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("id"))
    copies = cut_lineage(named.select("doc_id", "digest").join(classes, "digest").where("doc_id > id").select(F.col("doc_id").alias("a"), F.col("id").alias("b")))
    heads = named.select("doc_id", "n", "bands").join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti")

    # Buckets with the same members are the same bucket: a sum of hashed ids tells.
    banded = heads.select(F.col("doc_id").alias("id"), "n", F.explode("bands").alias("key"))
    mark = F.sum(F.shiftright(F.xxhash64("id"), 20)).alias("mark")
    live = banded.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), mark).where("low < high")
    live = live.groupBy("low", "high", "mark").agg(F.min("key").alias("key")).select("key")
    buckets = write_and_read(banded.join(live, "key").groupBy("key", "id").agg(F.max("n").alias("n")), new_work_dir(spark, "buckets"))
    members = buckets.select("id").distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null").where(probably_among("id", members))
    sets = write_and_read(texts.join(members, "id").select("id", F.pandas_udf(shingle_sets, "binary")("text").alias("shingles")), new_work_dir(spark, "shingle-sets"))

    near = linked_members(buckets, sets, similarity)
    components = cut_lineage(connected_components(copies.union(near)))
    out = signed.select("doc_id", F.col("n").alias("n_shingles")).join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))
