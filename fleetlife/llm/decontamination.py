"""Find benchmark passages in documents with the Wu-Manber multi-pattern search.

A pattern is a window of consecutive benchmark words. The search looks at the
last bytes of a stretch as long as the shortest pattern: a shift table says how
far it may jump when these bytes end no pattern, a bucket keyed by them selects
the patterns to compare when they do. Most of a clean document is never read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.textops import LOWER, limit_batches
from fleetlife.session import new_work_dir

WINDOW_WORDS = 13
# A document is contaminated if one word in so many lies in a benchmark passage.
HIT_SHARE = 20
# Bytes compared with the shift table. Long blocks keep the jumps long in text
# that shares its syllables with the patterns.
BLOCK_BYTES = 12
# Benchmark words whose search tables are built and sent to the executors at a time.
TABLE_WORDS = 100_000

# ASCII letters in lower case and digits stay, other ASCII becomes a space; bytes of other letters stay.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER)

FOUND = "n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(WORD_BYTES).split()


def padded(words: list[bytes]) -> bytes:
    return b" " + b" ".join(words) + b" "


class PatternSet:
    """The search tables of patterns whose lengths lie within a factor of two."""

    def __init__(self, patterns: Iterable[bytes]):
        patterns = list(patterns)
        self.shortest = min(map(len, patterns))
        self.block = min(BLOCK_BYTES, self.shortest)
        self.shift: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for pattern in patterns:
            for end in range(self.block, self.shortest + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(self.shortest - end, self.shift.get(block, self.shortest))
            self.buckets[pattern[self.shortest - self.block : self.shortest]].append(pattern)

    def search(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Every (position, pattern) at which a pattern occurs."""
        block, shift, jump = self.block, self.shift.get, self.shortest - self.block + 1
        end, size = self.shortest, len(text)
        while end <= size:
            step = shift(text[end - block : end], jump)
            if step:
                end += step
                continue
            start = end - self.shortest
            for pattern in self.buckets[text[end - block : end]]:
                if text.startswith(pattern, start):
                    yield start, pattern
            end += 1


class BenchmarkSearch:
    """Search tables for the windows of some benchmark items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int):
        self.items: dict[bytes, set[str | None]] = defaultdict(set)
        for item_id, words in items:
            for i in range(max(1, len(words) - window + 1)):
                self.items[padded(words[i : i + window])].add(item_id)
        by_length = defaultdict(list)
        for pattern in self.items:
            by_length[len(pattern).bit_length()].append(pattern)
        self.sets = [PatternSet(patterns) for patterns in by_length.values()]

    def __call__(self, text: str | None) -> tuple[int, list[dict], list[str]]:
        words = words_of(text)
        joined, spans, items = padded(words), set(), set()
        for patterns in self.sets:
            at = word = 0
            for start, pattern in patterns.search(joined):
                word += joined.count(b" ", at, start)
                at = start
                spans.add((word, word + pattern.count(b" ") - 2))
                items |= self.items[pattern]
        return len(words), [{"first": a, "last": b} for a, b in merged(spans)], sorted(items - {None})


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join spans of words that touch or overlap."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def item_blocks(benchmark: DataFrame, max_words: int, window: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """The benchmark's items with their words, in blocks of at most about twice `max_words` words.

    A longer item is cut into parts that share `window` - 1 words, so that every window lies in one part.
    """
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("id"), "text").toLocalIterator():
        words = words_of(row.text)
        for start in range(0, max(len(words) - window + 1, min(len(words), 1)), max_words):
            part = words[start : start + max_words + window - 1]
            block.append((row.id, part))
            held += len(part)
            if held >= max_words:
                yield block
                block, held = [], 0
    if block:
        yield block


def search_column(tables: Broadcast) -> Column:
    """The passages of one block of benchmark items in each text."""

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([tables.value(t) for t in texts], columns=["n_words", "spans", "items"])

    return search("text")


def search_more_blocks(docs: DataFrame, blocks: Iterable[list[tuple[str | None, list[bytes]]]], window: int) -> DataFrame | None:
    """Search one block after another and return what they found by the digest of the text; None without blocks.

    Only the tables of one block exist at a time. Texts without a passage leave no row.
    """
    spark = docs.sparkSession
    path, n = new_work_dir(spark, "benchmark-passages"), 0
    for n, items in enumerate(blocks, 1):
        tables = spark.sparkContext.broadcast(BenchmarkSearch(items, window))
        found = docs.select(F.sha2("text", 256).alias("digest"), search_column(tables).alias("found"))
        found.where(F.size("found.spans") > 0).write.parquet(f"{path}/block={n}")
        tables.destroy()
    if not n:
        return None
    # Equal texts have equal passages, so one row per block and text is enough.
    by_block = spark.read.parquet(path).groupBy("digest", "block").agg(F.first("found").alias("found"))
    return by_block.groupBy("digest").agg(F.collect_list("found").alias("more"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, table_words: int = TABLE_WORDS) -> DataFrame:
    """Return the documents with `leaks`, a struct of n_words, n_hit, items and contaminated.

    Every window of `window` consecutive words of a benchmark item is searched
    in every whole document; a shorter item is one window. n_hit counts the
    document's words inside any occurrence, items lists the ids found as sorted
    strings, and a document is contaminated if at least one word in twenty is
    hit. Null and empty texts have no words. Equal items are all listed; the
    passages of an item without an id count as hits, but nothing is listed.
    `leaks` replaces a column of that name.

    The benchmark may have any size: its first `table_words` words are searched
    as the result is read, and each further block of that size in a pass of its
    own over `docs`, which should therefore be a stored table.
    """
    limit_batches(docs.sparkSession)
    blocks = item_blocks(benchmark, table_words, window)
    first = docs.sparkSession.sparkContext.broadcast(BenchmarkSearch(next(blocks, []), window))
    more = search_more_blocks(docs, blocks, window)
    columns = [c for c in docs.columns if c != "leaks"]
    searched = docs.select(F.struct(*columns).alias("doc"), search_column(first).alias("found"), *([] if more is None else [F.sha2("text", 256).alias("digest")]))
    if more is None:
        spans, items = F.col("found.spans"), F.col("found.items")
        n_hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    else:
        # Passages of different blocks may overlap.
        searched = searched.join(more, "digest", "left").withColumn("found_all", F.concat(F.array("found"), F.coalesce("more", F.array())))
        spans, items = F.flatten("found_all.spans"), F.array_sort(F.array_distinct(F.flatten("found_all.items")))
        n_hit = F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"]))))).cast("bigint")
    counted = searched.select("doc", "found.n_words", n_hit.alias("n_hit"), items.alias("items"))
    contaminated = (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))
    return counted.select("doc.*", F.struct("n_words", "n_hit", "items", contaminated.alias("contaminated")).alias("leaks"))
