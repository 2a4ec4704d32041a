"""Helpers for operators that look for what many documents share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.session import new_work_dir
from fleetlife.sources.stores import write_and_read

# Members of a bucket that are compared in one group; larger buckets are cut into blocks.
BLOCK = 2_000
# Size of the bitmap of hashed ids that keeps rows without a partner out of a join.
BITMAP_BITS = 23


def hashed_bitmap(ids: DataFrame) -> np.ndarray:
    """A bitmap of a fixed size in which the upper bits of each 64-bit hash in `ids` (id) are set.

    It keeps out most of what has no partner; for very many ids it lets everything pass.
    """
    place = F.shiftrightunsigned("id", 64 - BITMAP_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    words = ids.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = (hashes.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return (bitmap[places >> 6] >> (places & 63)) & 1 == 1


def probably_among(column: str, ids: DataFrame) -> Column:
    """False for most values of `column` that `ids` (id) lacks, true for all that it has."""
    shared = ids.sparkSession.sparkContext.broadcast(hashed_bitmap(ids.select(F.xxhash64("id").alias("id"))))

    @F.pandas_udf("boolean")
    def is_set(hashes: pd.Series) -> pd.Series:
        return pd.Series(in_bitmap(shared.value, hashes.to_numpy(np.int64)))

    return is_set(F.xxhash64(column))


def deal_into_blocks(buckets: DataFrame, members: DataFrame, content: str, near: Callable[[Column, Column], Column], order: tuple[str, ...] = ("id",), weight: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Deal the members (id) of each bucket (key) into groups (i, j) of bounded size, so that whatever must be compared meets once.

    A bucket with more than BLOCK members is first compared with its first member
    by `order`, through `near` of two values of `content`, a column of `members`.
    Two members that are both near it need no comparison of their own, so only
    the others meet everything, block by block: a bucket of near copies costs work
    in proportion to its size. Members that need more memory than others may count
    for more than one, by `weight`.

    Returns the groups (key, i, j, own, id), where `own` is a member's block, and the
    members (id) near the first one of their bucket (head).
    """
    folder = new_work_dir(buckets.sparkSession, "large-buckets")
    rows = buckets.select("key", "id", (F.lit(1.0) if weight is None else weight).alias("weight"))
    large = rows.groupBy("key").agg(F.ceil(F.sum("weight") / BLOCK).cast("int").alias("parts")).where("parts > 1")
    large = write_and_read(large, f"{folder}/keys")
    small = rows.join(large, "key", "left_anti").select("key", *[F.lit(0).alias(c) for c in ("i", "j", "own")], "id")

    # A copy of the first member goes to each part of its bucket, so no task gets a whole bucket.
    rows = rows.join(large, "key").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    first = rows.join(members.select(*order), "id").groupBy("key", "parts").agg(F.min(F.struct(*order)).alias("first"))
    heads = first.select("key", F.col("first.id").alias("id"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).join(members, "id")
    heads = heads.select("key", "part", F.col("id").alias("head"), F.col(content).alias("head_content"))
    met = rows.join(members.select("id", content), "id").join(heads, ["key", "part"])
    met = write_and_read(met.select("key", "id", "weight", "head", near(F.col(content), F.col("head_content")).alias("near")), f"{folder}/compared")

    blocks = lambda which: F.ceil(F.sum(F.when(which, F.col("weight"))) / BLOCK).cast("int")
    counts = met.groupBy("key").agg(blocks(~F.col("near")).alias("far_blocks"), F.coalesce(blocks(F.col("near")), F.lit(1)).alias("near_blocks")).where("far_blocks > 0")
    deal = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    own = F.when(F.col("near"), F.col("far_blocks") + deal("near_blocks")).otherwise(deal("far_blocks"))
    last = F.when(F.col("near"), F.col("far_blocks")).otherwise(F.col("far_blocks") + F.col("near_blocks")) - 1
    meetings = F.transform(F.sequence(F.lit(0), last), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    dealt = met.join(counts, "key").withColumn("own", own).withColumn("group", F.explode(meetings)).select("key", "group.*", "own", "id")
    return small.unionByName(dealt), met.where("near and id != head").select("id", "head")


def dealt_groups(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
    """The groups of `deal_into_blocks`, from rows sorted by key, i and j; those of two blocks only if both have members."""
    for group in whole_groups(batches, ["key", "i", "j"]):
        if group["i"][0] == group["j"][0] or group["own"].min() != group["own"].max():
            yield group


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """The columns of each group of rows with equal integer keys, from batches that are sorted by them."""
    held: list[dict[str, np.ndarray]] = []
    last = None
    for batch in batches:
        columns = {name: batch[name].to_numpy() for name in batch}
        values = np.stack([columns[k] for k in keys], axis=1)
        cuts = (np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            key = values[start].tolist()
            if held and key != last:
                yield joined(held)
                held = []
            held.append({name: column[start:end] for name, column in columns.items()})
            last = key
    if held:
        yield joined(held)


def joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    return parts[0] if len(parts) == 1 else {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}


def after_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (doc, hash, first) for each document that has a hash after the first one, from rows (doc, hash) by hash and doc."""
    last = first = None
    for batch in batches:
        hashes, docs = batch["hash"].to_numpy(np.int64), batch["doc"].to_numpy(np.int64)
        if len(docs):
            new = np.append(hashes[0] != last, hashes[1:] != hashes[:-1])
            starts = np.maximum.accumulate(np.where(new, np.arange(len(docs)), -1))
            firsts = np.where(starts < 0, docs[0] if first is None else first, docs[starts])
            later = docs > firsts
            yield pd.DataFrame({"doc": docs[later], "hash": hashes[later], "first": firsts[later]})
            last, first = hashes[-1], firsts[-1]


def seen_before(found: DataFrame) -> DataFrame:
    """For each document (doc) the hashes that an earlier document has too, and the first documents that have them.

    `found` has one row per document and distinct hash. It is exchanged once and
    read in order, so the first document of a hash comes before all others and no
    hash is held in memory, however many documents have it.
    """
    later = found.select("doc", "hash").repartition("hash").sortWithinPartitions("hash", "doc").mapInPandas(after_first, "doc long, hash long, first long")
    return later.groupBy("doc").agg(F.collect_list("hash").alias("hashes"), F.collect_set("first").alias("firsts"))
