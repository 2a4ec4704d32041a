"""Remove lines that equal or nearly equal an earlier line, by a segment-partition edit join.

If two lines differ by at most T edits and one is cut into T + 1 segments, at
least one segment stands unchanged in the other line, shifted by no more than
the edits around it. So each line is looked up under few substrings, whose
places depend on the two lengths; only lines that share one are compared, with
a bit-parallel edit distance that computes nothing but a band of the matrix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.repeats import deal_into_blocks, dealt_groups, hashed_bitmap, in_bitmap
from fleetlife.llm.shingles import running_sums, runs_between
from fleetlife.llm.textops import doc_order, limit_batches, mix64, slices
from fleetlife.session import new_work_dir
from fleetlife.sources.stores import write_and_read

MAX_EDITS = 2
# Shorter lines are not compared by edits, and as they recur by chance in clean
# text, an exact repeat goes only along with the long lines next to it.
MIN_CHARS = 24


def line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line.encode("utf-8", "replace")) - 2**63


def long_lines(text: str | None) -> list[str]:
    """The lines of a text that are long enough to be compared, without white space around them."""
    return [line for line in map(str.strip, (text or "").split("\n")) if len(line) >= MIN_CHARS]


def distinct_line_hashes(texts: pd.Series) -> pd.Series:
    """The hashes of all lines of each text, short ones too, but not blank ones."""
    return pd.Series([[line_hash(line) for line in set(map(str.strip, (t or "").split("\n"))) if line] for t in texts])


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of the edits + 1 segments of a line."""
    size, longer = divmod(length, edits + 1)
    sizes = [size + (i > edits - longer) for i in range(edits + 1)]
    return [(sum(sizes[:i]), n) for i, n in enumerate(sizes)]


def lookup_plan(length: int, edits: int) -> list[tuple[int, int, int]]:
    """(start, end, salt) of the substrings under which a line of this length meets lines that are not longer."""
    plan = []
    for other in range(max(1, length - edits), length + 1):
        for i, (start, size) in enumerate(segments(other, edits)):
            shift, right = length - other, edits - i
            first, last = max(start - i, start + shift - right, 0), min(start + i, start + shift + right, length - size)
            plan += [(at, at + size, other * (edits + 1) + i) for at in range(first, last + 1)]
    return plan


def common_start(a: str, b: str) -> int:
    """How many characters two texts share at their start, found by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether two texts are at most `edits` insertions, deletions and substitutions apart."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > edits:
        return False
    start = common_start(a, b)
    a, b = a[:start - 1 if start else None:-1], b[:start - 1 if start else None:-1]
    end = common_start(a, b)
    a, b = a[end:], b[end:]
    if len(a) <= edits or not b:
        return len(a) <= edits
    # Bit k of a column stands for row (column - edits + k) of the matrix.
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << (i + edits)
    band = (1 << (2 * edits + 1)) - 1
    rises, falls, distance = band & ~((1 << edits) - 1), 0, edits
    for column, char in enumerate(b):
        match = (places.get(char, 0) >> column) & band
        diagonal = ((((match & rises) + rises) ^ rises) | match | falls) & band
        right_up = (falls | ~(diagonal | rises)) & band
        right_down = diagonal & rises
        lowest = len(a) - 1 - column + edits  # the last row, once the band has reached it
        if lowest >= 2 * edits:
            distance += not diagonal >> (2 * edits) & 1
            if distance > 3 * edits:  # the last row lies at most 2 * edits lower
                return False
        else:
            distance += (right_up >> lowest & 1) - (right_down >> lowest & 1)
        rises = (right_down | ~((diagonal >> 1) | right_up)) & band
        falls = (diagonal >> 1) & right_up
    return distance <= edits


def covered(lines: list[str], blocks: np.ndarray, edits: int) -> Iterator[int]:
    """Places of the lines that are near an earlier line of the list; lines of one block (of two) were compared elsewhere."""
    if len(lines) == 2:
        if within_edits(*lines, edits):
            yield 1
        return
    letters = np.array([np.bincount(np.frombuffer(t.encode("utf-8", "replace"), np.uint8) & 31, minlength=32) for t in lines], np.int32)
    lengths, apart = np.array([len(t) for t in lines]), blocks.min() != blocks.max()
    for i in range(1, len(lines)):
        # One edit of a character of up to four bytes changes at most eight counts.
        near = (np.abs(lengths[:i] - lengths[i]) <= edits) & (np.abs(letters[:i] - letters[i]).sum(axis=1) <= 8 * edits)
        found = np.flatnonzero(near & ~(apart & (blocks[:i] == blocks[i])))
        if any(within_edits(lines[i], lines[j], edits) for j in found):
            yield i


@lru_cache(maxsize=4096)
def lookup_table(length: int, edits: int) -> np.ndarray:
    return np.array(lookup_plan(length, edits), np.int64).T


def lookup_keys(lines: list[str], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed substrings under which the lines are looked up, and the line of each."""
    tables = [lookup_table(len(line), edits) for line in lines]
    counts = np.array([t.shape[1] for t in tables])
    offsets = np.repeat(np.cumsum([0, *map(len, lines[:-1])]), counts)
    starts, ends, salts = np.concatenate(tables, axis=1)
    codes = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    found = runs_between(running_sums(mix64(codes + np.uint64(1))), starts + offsets, ends + offsets)
    return mix64(found + salts.astype(np.uint64)).view(np.int64), np.repeat(np.arange(len(lines)), counts)


def looked_up(docs: DataFrame, edits: int, wanted: Broadcast | None = None) -> DataFrame:
    """Every (key, id) under which a long line of the documents is looked up; only keys in the bitmap `wanted`, if given."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for part in slices(texts, 500_000):
                if lines := list({line for text in texts[part] for line in long_lines(text)}):
                    key, line = lookup_keys(lines, edits)
                    if wanted is not None:
                        chosen = in_bitmap(wanted.value, key)
                        key, line = key[chosen], line[chosen]
                    yield pd.DataFrame({"key": key, "id": np.array([line_hash(t) for t in lines], np.int64)[line]})

    return docs.select("text").mapInPandas(keys, "key long, id long")


def near_earlier_lines(docs: DataFrame, firsts: DataFrame, edits: int) -> DataFrame:
    """The hashes (id) of lines that are near a line which occurs first in an earlier place; `firsts` has hash and first."""
    spark = docs.sparkSession
    # Few keys are shared by different lines. They are found first, so that the lines' other keys travel once only.
    several = looked_up(docs, edits).groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    several = write_and_read(several, new_work_dir(spark, "shared-keys"))
    wanted = spark.sparkContext.broadcast(hashed_bitmap(several.withColumnRenamed("key", "id")))
    shared = write_and_read(looked_up(docs, edits, wanted).join(several, "key").distinct(), new_work_dir(spark, "shared-segments"))
    ids = shared.select("id").distinct()
    chosen = spark.sparkContext.broadcast(hashed_bitmap(ids))

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                own = list(set(long_lines(text)))
                hashes = np.array([line_hash(line) for line in own], np.int64)
                found = np.flatnonzero(in_bitmap(chosen.value, hashes))
                if len(found):
                    yield pd.DataFrame({"id": hashes[found], "line": [own[i] for i in found]})

    texts = docs.select("text").mapInPandas(lines, "id long, line string").join(ids, "id").dropDuplicates(["id"])
    texts = write_and_read(texts.join(firsts.withColumnRenamed("hash", "id"), "id"), new_work_dir(spark, "lines"))

    @F.pandas_udf("boolean")
    def near(lines: pd.Series, others: pd.Series) -> pd.Series:
        return pd.Series([within_edits(a, b, edits) for a, b in zip(lines, others)], dtype=bool)

    dealt, after_first = deal_into_blocks(shared, texts, "line", near, order=("first", "id"))
    grouped = dealt.join(texts, "id").repartition("key", "i", "j").sortWithinPartitions("key", "i", "j", "first", "id")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in dealt_groups(batches):
            if found := list(covered(group["line"].tolist(), group["own"], edits)):
                yield pd.DataFrame({"id": group["id"][found]})

    return grouped.mapInPandas(compare, "id long").union(after_first.select("id")).distinct()


def going(lines: list[str], repeated: list[bool]) -> list[bool]:
    """Which lines go: long ones that are repeated, and repeated or blank short ones if the nearest long lines on both sides go.

    Short lines before the first long line or after the last have one such
    neighbour. A text of short lines only goes if all of them are repeated.
    """
    long = [len(line) >= MIN_CHARS for line in lines]
    if not any(long):
        return [any(repeated) and all(again or not line for line, again in zip(lines, repeated))] * len(lines)
    gone = [again or not line for line, again in zip(lines, repeated)]
    for order in (range(len(lines)), range(len(lines) - 1, -1, -1)):
        neighbour = True
        for i in order:
            if long[i]:
                neighbour = repeated[i]
            elif not neighbour:
                gone[i] = False
    return gone


def without_lines(text: str | None, gone: np.ndarray | None) -> tuple[str | None, int, int]:
    """The text without the lines whose hashes are `gone` and without repeats of its own lines; lines before, lines removed."""
    if text is None:
        return None, 0, 0
    seen, repeated, lines = set() if gone is None else set(gone.tolist()), [], text.split("\n")
    bare = [line.strip() for line in lines]
    for line in bare:
        own = line_hash(line) if line else None
        repeated.append(own in seen)
        if line:
            seen.add(own)
    if not any(repeated):
        return text, len(lines), 0
    kept = [line for line, drop in zip(lines, going(bare, repeated)) if not drop]
    return text if len(kept) == len(lines) else "\n".join(kept), len(lines), len(lines) - len(kept)


def remove_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Return the documents with repeated lines cut out of `text`, and `lines`, a struct of n_lines and n_removed.

    A line goes if an equal line stands before it, or if a line within `edits`
    edits occurs first in an earlier document (in the same document: has the
    smaller hash). Lines under 24 characters go only if an equal line stands
    before them and the long lines next to them go too, so a copy goes whole.
    Documents are ordered by doc_id, those without an id last; rows that share
    an id are one document. Null texts stay null; a text may end up empty.
    `lines` replaces a column of that name.
    """
    spark, columns = docs.sparkSession, [c for c in docs.columns if c != "lines"]
    hashes = F.pandas_udf(distinct_line_hashes, "array<long>")
    limit_batches(spark)
    found = write_and_read(docs.select(doc_order().alias("doc"), F.explode(hashes("text")).alias("hash")), new_work_dir(spark, "line-hashes"))
    firsts = found.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
    near = near_earlier_lines(docs.select("text"), firsts.drop("last"), edits).select(F.col("id").alias("hash"), F.lit(True).alias("near"))
    marked = firsts.join(near, "hash", "left").where("near or first < last")
    gone = found.join(marked, "hash").where("near or doc > first").groupBy("doc").agg(F.collect_set("hash").alias("gone"))
    gone = write_and_read(gone, new_work_dir(spark, "repeated-lines"))

    @F.pandas_udf("text string, n_lines int, n_removed int")
    def cleaned(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_lines(t, g) for t, g in zip(texts, gone)], columns=["text", "n_lines", "n_removed"])

    joined = docs.select(F.struct(*columns).alias("d"), doc_order().alias("doc")).join(gone, "doc", "left").select("d", cleaned("d.text", "gone").alias("new"))
    kept = [F.col("new.text").alias(c) if c == "text" else F.col("d")[c].alias(c) for c in columns]
    return joined.select(*kept, F.struct("new.n_lines", "new.n_removed").alias("lines"))
