"""Find periodic runs: stretches of a text that say the same few words over and over.

A run is a longest stretch in which words one period apart are equal. Every run
holds a Lyndon word of its period, under one of two orders of the words, that is
the longest one at its start. So the longest Lyndon word at each position is a
candidate, and how far words a period apart stay equal, to the right in the text
and to the left in its reversal, gives the run around it. Suffix trees of both
answer that in constant time: two suffixes agree up to their lowest common
ancestor, the shallowest node on the Euler tour between their leaves.

Trees are built only for stretches that can hold a run. A run of n words that
says its period at least m times has each of its words again within n / m words,
so words without such a neighbour part the text until nothing changes. Most
prose leaves nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.textops import limit_batches

MIN_WORDS, MIN_PERIODS = 6, 4
FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, text string"


class SuffixTree:
    """Ukkonen's suffix tree of a list of integers from 1 up, with a last 0 that occurs nowhere else."""

    def __init__(self, symbols: list[int]):
        self.text = text = [*symbols, 0]
        self.width = width = max(text) + 1
        n = len(text)
        # Node 0 is the root; an edge is found by its upper node and first symbol.
        start, end, link, edges = [0], [0], [0], {}
        node = at = length = pending = 0
        for i, symbol in enumerate(text):
            pending += 1
            split = 0
            while pending:
                if not length:
                    at = i
                key = node * width + text[at]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(start)
                    start.append(i)
                    end.append(n)
                    link.append(0)
                    link[split] = node
                    split = 0
                else:
                    size = end[child] - start[child]
                    if length >= size:
                        node, at, length = child, at + size, length - size
                        continue
                    middle = start[child] + length
                    if text[middle] == symbol:
                        length += 1
                        link[split] = node
                        break
                    inner = len(start)
                    edges[key] = inner
                    edges[inner * width + text[middle]] = child
                    edges[inner * width + symbol] = inner + 1
                    start += (start[child], i)
                    end += (middle, n)
                    link += (0, 0)
                    start[child] = middle
                    link[split] = inner
                    split = inner
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    at = i - pending + 1
            link[0] = 0
        self.sizes = (np.array(end) - np.array(start)).tolist()
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        order = np.argsort(keys)
        self.children = children[order].tolist()
        self.first_child = np.searchsorted(keys[order] // width, np.arange(len(start) + 1)).tolist()
        self.ends_here = (keys[order] % width == 0).tolist()

    def leaves(self, end_first: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes in the order of an Euler tour, and how many symbols each shares with the one before.

        Where a suffix ends it comes before all that go on, or after them.
        """
        children, first, sizes, n = self.children, self.first_child, self.sizes, len(self.text)
        suffixes, shared = [], []
        stack, low = [(0, 0, 0)], 0
        while stack:
            node, depth, above = stack.pop()
            low = min(low, above)
            i, j = first[node], first[node + 1]
            if i == j:
                suffixes.append(n - depth)
                shared.append(low)
                low = n
                continue
            # The stack gives the last one back first.
            below = [(c, depth + sizes[c], depth) for c in children[i:j]]
            if not end_first and self.ends_here[i]:
                below.append(below.pop(0))
            below.reverse()
            stack += below
        return np.array(suffixes), np.array(shared)


class CommonPrefixes:
    """How many symbols two suffixes of a text share, in constant time each."""

    def __init__(self, suffixes: np.ndarray, shared: np.ndarray):
        self.rank = np.empty(len(suffixes), np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        self.lowest = [shared.astype(np.int32)]
        while (step := 1 << len(self.lowest)) <= len(shared):
            last = self.lowest[-1]
            self.lowest.append(np.minimum(last[: len(last) - step // 2], last[step // 2 :]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            mine = level == k
            out[mine] = np.minimum(self.lowest[k][low[mine]], self.lowest[k][high[mine] - (1 << k)])
        return out


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each position but the last the next one with a smaller rank; the last has the smallest."""
    out, waiting = [0] * len(rank), []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            out[waiting.pop()] = i
        waiting.append(i)
    return np.array(out[:-1], np.int64)


def runs_in(symbols: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """The rows (start, length, period) of all long enough runs in a list of integers from 1 up."""
    n = len(symbols)
    tree = SuffixTree(symbols.tolist())
    suffixes, shared = tree.leaves()
    right = CommonPrefixes(suffixes, shared)
    left = CommonPrefixes(*SuffixTree(symbols[::-1].tolist()).leaves())
    # In the second order the symbols run backwards, but an ended suffix still comes first.
    backwards = np.empty(n + 1, np.int64)
    backwards[tree.leaves(end_first=False)[0]] = np.arange(n + 1, 0, -1)
    backwards[n] = 0
    found = []
    for rank in (right.rank, backwards):
        start, after = np.arange(n), next_smaller(rank.tolist())
        period = after - start
        before = left(n - start, n - after)
        length = period + before + right(start, after)
        fits = (length >= min_words) & (length >= min_periods * period)
        found.append(np.stack([start - before, length, period], axis=1)[fits])
    return np.unique(np.concatenate(found), axis=0)


def stretches(symbols: np.ndarray, min_words: int, min_periods: int) -> Iterator[tuple[int, int]]:
    """Start and end of the parts of a text that can hold a run; no run reaches beyond one."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    gaps = np.where(np.diff(symbols[order]) == 0, np.diff(order), n)
    nearest = np.empty(n, np.int64)
    nearest[order] = np.minimum(np.append(n, gaps), np.append(gaps, n))
    places, part = np.arange(n), np.zeros(n, np.int64)
    while len(places):
        sizes = np.bincount(part)[part]
        fits = (nearest[places] * min_periods <= sizes) & (sizes >= min_words)
        if fits.all():
            break
        # What is left of a part falls apart where words are missing.
        part = (part + np.cumsum(~fits))[fits]
        places = places[fits]
        part = np.cumsum(np.append(0, np.diff(part) != 0)) if len(part) else part
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist() if len(places) else []
    for i, j in zip(cuts, cuts[1:]):
        yield int(places[i]), int(places[j - 1]) + 1


def periodic_runs(text: str | None, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> tuple[int, list[dict], str | None]:
    """Number of words, runs by start and period, and the text with each run cut to its first period."""
    words = (text or "").encode("utf-8", "replace").split()
    known: dict[bytes, int] = {}
    symbols = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    runs, kept = [], np.ones(len(words), bool)
    for start, end in stretches(symbols, min_words, min_periods) if len(words) >= min_words else ():
        local = np.unique(symbols[start:end], return_inverse=True)[1] + 1
        for first, length, period in (runs_in(local, min_words, min_periods) + [start, 0, 0]).tolist():
            runs.append((first, period, length))
            kept[first + period : first + length] = False
    if text is not None:
        text = b" ".join(words if kept.all() else [words[i] for i in np.flatnonzero(kept)]).decode()
    return len(words), [{"start": s, "length": n, "period": p} for s, p, n in sorted(runs)], text


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Return the documents with `periodic`, a struct of n_words, runs and text.

    Words are parted by ASCII white space and compared as they are written. runs
    lists all runs of at least `min_words` words that say their period at least
    `min_periods` (two or more) times, by start and period, with the number of
    their first word, their length and their period in words. text is the text
    without the words that repeat a run's first period, joined by single spaces.
    A null text has no words and stays null, an empty one stays empty. Each row is
    judged on its own. `periodic` replaces a column of that name.
    """
    if min_periods < 2:
        raise ValueError("a run says its period at least twice")
    limit_batches(docs.sparkSession)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([periodic_runs(t, min_words, min_periods) for t in texts], columns=["n_words", "runs", "text"])

    columns = [c for c in docs.columns if c != "periodic"]
    return docs.select(*columns, search("text").alias("periodic"))
