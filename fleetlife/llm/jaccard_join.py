"""Join documents whose sets of word shingles have a high Jaccard similarity, exactly, in metric space.

One minus the similarity is a distance, so the triangle inequality holds: two
documents within distance t of each other differ by at most t in their distance
to any third one. The join uses it with pivots:

1. Pivots come from the corpus. Ordered by hash, the first shingles of two linked
   documents have a known number in common. The first document with a shingle is
   the pivot of all that have it, and a document belongs to the region of the pivot
   it shares most with. A document on the boundary goes to further regions as well,
   until what it shares with the pivots left out can't make up a link. One that
   shares too little with all others leaves the join.
2. In a region a pivot takes all documents within t into its cell, then the next
   document without a cell is a pivot, and so on. A member of a cell is compared
   with others only if it lies so far out that one from another cell, at most 2t
   from the pivot, can be within t of it.
3. A region too large for one task is compared with its pivot first. What lies
   within t is one group already; only the others, and members as far out as they
   can reach, are dealt into blocks that meet two by two.

Documents far from all pivots would make plain nearest-pivot regions useless: two
texts mostly share nothing, and all distances are 1. Links are found so that
whatever is connected stays connected; copies are never expanded into pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.components import connected_components
from fleetlife.llm.repeats import probably_among, whole_groups
from fleetlife.llm.shingles import shingle_hashes
from fleetlife.llm.textops import limit_batches
from fleetlife.session import cut_lineage, new_work_dir
from fleetlife.sources.stores import write_and_read

# Least similarity of a link, in percent.
PERCENT = 80
# One shingle in so many is asked for in common among the first ones.
SPREAD = 10
# Shingles of the documents that one task compares.
REGION_SHINGLES = 2_000_000


def sign(texts: pd.Series, percent: int) -> pd.DataFrame:
    """Size and digest of each text's shingle set, and its first shingles by hash.

    Linked sets of a and b shingles share at least ceil(percent * max(a, b)), so
    these first ones of both have min(a, b) // SPREAD + 1 in common.
    """
    rows = []
    for shingles in map(shingle_hashes, texts):
        n = len(shingles)
        first = shingles[: n - -(-percent * n // 100) + n // SPREAD + 1]
        rows.append((n, xxhash.xxh3_128_digest(shingles.tobytes()) if n else None, first.view(np.int64)))
    return pd.DataFrame(rows, columns=["n", "digest", "first"])


def pivot_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (id, pivot) for shingles that several documents have, from rows (shingle, id) in that order."""
    shingle = pivot = None
    alone = False
    for batch in batches:
        shingles, ids = batch["shingle"].to_numpy(np.int64), batch["id"].to_numpy(np.int64)
        if not len(ids):
            continue
        new = np.append(shingles[0] != shingle, shingles[1:] != shingles[:-1])
        starts = np.flatnonzero(new)
        pivots = np.append(ids[:1] if new[0] else pivot, ids[starts[starts > 0]])[np.cumsum(np.append(False, new[1:]))]
        later = ~new
        shared = later.copy()
        shared[:-1] |= later[1:]
        out = pd.DataFrame({"id": ids[shared], "pivot": pivots[shared]})
        if later[0] and alone:
            out.loc[len(out)] = (pivot, pivot)
        yield out
        shingle, pivot, alone = shingles[-1], int(pivots[-1]), bool(new[-1])


def find_regions(signed: DataFrame, percent: int) -> DataFrame:
    """The regions (pivot, id, n, several) in which linked documents meet; two linked documents share at least one."""
    shingles = signed.select(F.explode("first").alias("shingle"), F.col("doc_id").alias("id"))
    shared = shingles.repartition("shingle").sortWithinPartitions("shingle", "id").mapInPandas(pivot_of_each, "id long, pivot long")
    named = signed.groupBy(F.col("doc_id").alias("id")).agg(F.min("n").alias("n"), (F.min("digest") != F.max("digest")).alias("several"))
    votes = shared.groupBy("id", "pivot").agg(F.count(F.lit(1)).alias("votes")).join(named, "id")
    # The least that a linked document, however small, has in common with this one.
    least = F.floor(F.ceil(F.col("n") * percent / 100) / SPREAD) + 1
    mine = Window.partitionBy("id")
    weakest = mine.orderBy("votes", F.desc("pivot")).rowsBetween(Window.unboundedPreceding, 0)
    judged = votes.select("pivot", "id", "n", "several", least.alias("least"), F.sum("votes").over(mine).alias("all"), F.sum("votes").over(weakest).alias("left_out"))
    return judged.where("all >= least and 2 * left_out >= least").select("pivot", "id", "n", "several")


class Region:
    """Documents that one task compares, with the places of each of their shingles."""

    def __init__(self, ids: np.ndarray, sets: list[bytes], percent: int):
        self.ids, self.percent = ids.tolist(), percent
        self.sizes = np.array([len(s) // 8 for s in sets])
        self.ends = np.cumsum(self.sizes)
        _, self.values, self.often = np.unique(np.frombuffer(b"".join(sets), np.uint64), return_inverse=True, return_counts=True)
        self.holders = np.repeat(np.arange(len(ids)), self.sizes)[np.argsort(self.values, kind="stable")]
        self.first = np.cumsum(self.often) - self.often
        self.group = np.arange(len(ids))

    def compare(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """How many shingles each document shares with document i, and how many both have together."""
        mine = self.values[self.ends[i] - self.sizes[i] : self.ends[i]]
        often = self.often[mine]
        places = np.repeat(self.first[mine] - np.cumsum(often) + often, often) + np.arange(often.sum())
        shared = np.bincount(self.holders[places], minlength=len(self.sizes))
        return shared, self.sizes + self.sizes[i] - shared

    def link(self, i: int, linked: np.ndarray) -> Iterator[tuple[int, int]]:
        """One link from document i to each other group among the linked ones, which then are one group."""
        groups, at = np.unique(self.group[linked], return_index=True)
        for group, other in zip(groups.tolist(), np.flatnonzero(linked)[at].tolist()):
            if group != self.group[i]:
                yield self.ids[i], self.ids[other]
                self.group[self.group == group] = self.group[i]

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect all that is connected, cell by cell."""
        n, percent = len(self.ids), self.percent
        cell, distance, around = np.full(n, -1), np.zeros(n), {}
        for i in range(n):
            if cell[i] < 0:
                shared, union = self.compare(i)
                linked = 100 * shared >= percent * union
                yield from self.link(i, linked)
                mine = linked & (cell < 0)
                cell[mine], distance[mine] = i, 1 - shared[mine] / union[mine]
                others = np.flatnonzero(~linked & (100 * shared >= (2 * percent - 100) * union))
                around[i] = others, 1 - shared[others] / union[others]
        for i, (others, far) in around.items():
            apart = self.group[others] != self.group[i]
            if apart.any():
                reach = far[apart].min() - (1 - percent / 100) - 1e-9
                for x in np.flatnonzero((cell == i) & (distance >= reach)).tolist():
                    shared, union = self.compare(x)
                    yield from self.link(x, 100 * shared >= percent * union)
                    if (self.group[others] == self.group[i]).all():
                        break

    def links_between(self, side: np.ndarray) -> Iterator[tuple[int, int]]:
        """Links between the documents of two sides, from each of the smaller side."""
        few = side if 2 * side.sum() <= len(side) else ~side
        for i in np.flatnonzero(few).tolist():
            shared, union = self.compare(i)
            yield from self.link(i, (100 * shared >= self.percent * union) & (side != side[i]))


def compare_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) in each group (pivot, i, j) of `members` (id, side); where i and j differ, only between its sides."""
    grouped = members.join(sets, "id").repartition("pivot", "i", "j").sortWithinPartitions("pivot", "i", "j", "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["pivot", "i", "j"]):
            region = Region(group["id"], group["shingles"].tolist(), percent)
            links = region.links() if group["i"][0] == group["j"][0] else region.links_between(group["side"].astype(bool))
            if found := list(links):
                yield pd.DataFrame(found, columns=["a", "b"])

    return grouped.mapInPandas(compare, "a long, b long")


def compare_with_pivots(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add the distance of each member of a region to its pivot, and whether it is linked with it.

    `members` has pivot, id, n and blocks, the number of tasks that share a region.
    """
    slots = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("slot")
    pivots = members.select("pivot", "blocks").distinct().select("pivot", slots, F.col("pivot").alias("id"), F.lit(-1).cast("long").alias("n"))
    dealt = members.select("pivot", F.pmod(F.xxhash64("id"), "blocks").alias("slot"), "id", "n").union(pivots)
    grouped = dealt.join(sets, "id").repartition("pivot", "slot").sortWithinPartitions("pivot", "slot", "n")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["pivot", "slot"]):
            shingles = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
            first = int(np.searchsorted(group["n"], 0))
            if first == len(shingles):
                continue
            values, n = np.concatenate(shingles[first:]), np.array([len(s) for s in shingles[first:]])
            # An id with several texts has several rows; the nearest counts.
            for pivot in shingles[:first]:
                shared = np.add.reduceat(np.isin(values, pivot), np.cumsum(n) - n, dtype=np.int64)
                union = n + len(pivot) - shared
                yield pd.DataFrame({"pivot": group["pivot"][first:], "id": group["id"][first:], "n": n, "distance": 1 - shared / union, "linked": 100 * shared >= percent * union})

    found = grouped.mapInPandas(compare, "pivot long, id long, n long, distance double, linked boolean")
    return found.groupBy("pivot", "id").agg(F.max("n").alias("n"), F.min("distance").alias("distance"), F.max("linked").alias("linked"))


def blocks_of(n: Column, size: int) -> Column:
    return F.ceil(F.coalesce(F.sum(n), F.lit(0)) / size)


def meetings(judged: DataFrame, percent: int, size: int) -> DataFrame:
    """Deal what is left of large regions into groups (pivot, i, j) in which all meet that may be linked.

    Documents that are not linked with the pivot (side 0) meet each other, and
    those linked with it (side 1) that are far enough out.
    """
    outside = judged.where("not linked").groupBy("pivot").agg(F.min("distance").alias("nearest"), blocks_of(F.col("n"), size // 2).alias("outer"))
    left = judged.join(outside, "pivot").where(~F.col("linked") | (F.col("distance") >= F.col("nearest") - (1 - percent / 100) - 1e-9))
    inner = left.groupBy("pivot").agg(blocks_of(F.when(F.col("linked"), F.col("n")), size // 2).alias("inner"))
    left = left.join(inner, "pivot").withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("linked"), F.col("inner")).otherwise(F.col("outer"))))
    place = F.when(F.col("linked"), F.col("outer") + F.col("own")).otherwise(F.col("own"))
    last = F.when(F.col("linked"), F.col("outer")).otherwise(F.col("outer") + F.col("inner")) - 1
    groups = F.transform(F.sequence(F.lit(0).cast("long"), last), lambda k: F.struct(F.least(k, "place").alias("i"), F.greatest(k, "place").alias("j")))
    dealt = left.withColumn("place", place).select("pivot", "id", "place", F.explode(groups).alias("group"))
    return dealt.select("pivot", "group.*", "id", (F.col("place") == F.col("group.j")).cast("int").alias("side"))


def join_similar(docs: DataFrame, percent: int = PERCENT, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Return doc_id, n_shingles and component_id for every document.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of `percent` or more; component_id is the smallest doc_id that a
    document is connected to, itself included. Null texts and texts without words
    are linked with nothing. A document without an id is not linked and has no
    component. Rows that share a doc_id are one document in the result of a link,
    and each row is returned. Other columns are not read.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    signature = F.pandas_udf(lambda texts: sign(texts, percent), "n long, digest binary, first array<long>")
    signed = write_and_read(docs.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"), new_work_dir(spark, "first-shingles"))
    named = signed.where("doc_id is not null and n > 0")
    # Equal sets are one class; its first document stands for it.
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("id"))
    copies = cut_lineage(named.select("doc_id", "digest").join(classes, "digest").where("doc_id > id").select(F.col("doc_id").alias("a"), F.col("id").alias("b")))

    heads = find_regions(named, percent).join(copies.select(F.col("a").alias("id"), F.lit(True).alias("copy")).distinct(), "id", "left")
    heads = write_and_read(heads.where("several or copy is null").select("pivot", "id", "n"), new_work_dir(spark, "regions"))
    sizes = heads.groupBy("pivot").agg(blocks_of(F.col("n"), region_shingles).alias("blocks"), F.count(F.lit(1)).alias("members")).where("members > 1")
    regions = cut_lineage(heads.join(sizes.drop("members"), "pivot"))
    small, large = regions.where("blocks = 1"), regions.where("blocks > 1")

    members = regions.select("id").union(large.select("pivot")).distinct()
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("id is not null").where(probably_among("id", members))
    shingles = F.pandas_udf(lambda texts: pd.Series([shingle_hashes(t).tobytes() for t in texts]), "binary")
    sets = write_and_read(texts.join(members, "id").select("id", shingles("text").alias("shingles")), new_work_dir(spark, "region-sets"))

    whole = small.select("pivot", F.lit(0).cast("long").alias("i"), F.lit(0).cast("long").alias("j"), "id", F.lit(0).alias("side"))
    judged = cut_lineage(compare_with_pivots(large, sets, percent))
    links = compare_groups(whole.union(meetings(judged, percent, region_shingles)), sets, percent)
    links = links.union(judged.where("linked and id != pivot").select("id", "pivot")).union(copies)
    components = cut_lineage(connected_components(links))
    out = signed.select("doc_id", F.col("n").alias("n_shingles")).join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
