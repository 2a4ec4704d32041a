"""Align two tokenizers over a corpus: which tokens of one cover the same text as which tokens of the other.

Byte offsets at which tokens of both tokenizers end cut a text into groups, and
every token of one side is linked with every token of the other in its group.
How many documents hold a linked pair of ids is counted by external spilling:

1. Each task reduces the pair-document records of a block of texts to its
   distinct pairs, parts them by the low bits of the first id and writes them as
   sorted, compressed runs.
2. A heap merges the runs of a part, a bounded number at a time, until one is
   left. It is ordered by the first id, so an id's highest count is known as soon
   as the merge has passed it.
3. The counts stream back to the blocks, where the links of each document meet them.

No task holds more than one block or a bounded number of runs, and a pair that
every document has costs one record per block.

Neither tokenizer joins text across a single space between two words, so the
alignment of a word is worked out once per block, not once per occurrence.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlife.llm.repeats import whole_groups
from fleetlife.llm.textops import doc_order, limit_batches
from fleetlife.session import new_work_dir
from fleetlife.sources.stores import write_and_read

# Words in a block, parts by first id, and runs that are merged at a time.
BLOCK_WORDS, PARTS, FAN_IN = 1_000_000, 64, 64
# Words whose pairs are sorted together.
SORTED_WORDS = 200_000
NO_ID = 2**63 - 1

RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
SPACE_RUN = re.compile(r"\s\s|^\s|\s$")
BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


def piece_bytes(piece: str) -> bytes:
    return bytes([int(piece[3:5], 16)]) if re.fullmatch(r"<0x[0-9A-F]{2}>", piece) else piece.replace("▁", " ").encode()


def words_of(text: str) -> list[str]:
    """The text cut at each single space between two words; white space of other kinds stays."""
    return BETWEEN_WORDS.split(text) if SPACE_RUN.search(text) else text.split(" ")


class Aligner:
    """Both tokenizers, with the bytes of their tokens."""

    def __init__(self, byte_bpe: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_bpe)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters, vocabulary = byte_letters(), self.a.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.bytes_b = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        if any(re.search(r"\S ", t.decode(errors="ignore")) for t in chain(self.bytes_a, self.bytes_b)):
            raise ValueError("a token holds a space after a letter, so words can't be aligned on their own")
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        numbers = [str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))]
        self.ended = {end: np.array([n + end for n in numbers], object) for end in ",|;"}

    def align(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Per word the row (known, n_a, n_b, n_groups, n_links) and its groups as text; the linked pairs of ids of all words in turn."""
        spaced = [" " + w for w in words]
        a = [e.ids for e in self.a.encode_batch_fast(spaced, add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        raw = [w.encode("utf-8", "replace") for w in spaced]
        known = np.zeros(len(words), bool)
        for i, text in enumerate(raw):
            known[i] = b"".join([self.bytes_a[t] for t in a[i]]) == text == b"".join([self.bytes_b[t] for t in b[i]])
            if not known[i]:
                a[i], b[i], raw[i] = [], [], b""
        n_a, n_b, sizes = (np.fromiter(map(len, x), np.int64, len(words)) for x in (a, b, raw))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64, n.sum()) for x, n in ((a, n_a), (b, n_b)))
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        both = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(both)), np.bincount(group_b, minlength=len(both))
        first_a, first_b = np.cumsum(in_a) - in_a, np.cumsum(in_b) - in_b

        times = in_b[group_a]
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        pairs = np.repeat(ids_a * len(self.bytes_b), times) + ids_b[np.repeat(first_b[group_a], times) + nth]

        shown = np.empty(len(ids_a) + len(ids_b), object)
        last_a, last_b = np.diff(group_a, append=-1) != 0, np.diff(group_b, append=-1) != 0
        shown[np.arange(len(ids_a)) + first_b[group_a]] = np.where(last_a, self.ended["|"][ids_a], self.ended[","][ids_a])
        shown[np.arange(len(ids_b)) + (first_a + in_a)[group_b]] = np.where(last_b, self.ended[";"][ids_b], self.ended[","][ids_b])
        tokens = np.append(0, np.cumsum(n_a + n_b)).tolist()
        shown = shown.tolist()
        texts = ["".join(shown[i:j]) for i, j in zip(tokens, tokens[1:])]

        groups = np.append(0, np.searchsorted(both, np.cumsum(sizes), "right"))
        links = np.append(0, np.cumsum(in_a * in_b))[groups]
        return np.stack([known, n_a, n_b, np.diff(groups), np.diff(links)], axis=1), pairs, texts


@lru_cache(maxsize=1)
def aligner(byte_bpe: str, pieces: bytes) -> Aligner:
    return Aligner(byte_bpe, pieces)


def packed(*arrays: np.ndarray) -> bytes:
    """Integers compressed byte by byte: all lowest bytes first, then the next ones, which are mostly equal."""
    planes = [(a.dtype.str, np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T).tobytes()) for a in arrays]
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(planes))


def unpacked(data: bytes) -> list[np.ndarray]:
    planes = pickle.loads(zstandard.ZstdDecompressor().decompress(data))
    return [np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel() for kind, p in planes]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Block:
    """The texts that a task has aligned since it last wrote its runs."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.places, self.pairs, self.texts = aligner, {}, [], []
        self.counts = np.zeros((0, 5), np.int64)
        self.docs, self.words, self.sizes, self.digests, self.n_words = [], [], [], [], 0

    def add(self, ids: np.ndarray, texts: Iterable[str | None]) -> None:
        texts = [words_of(t) if t else [] for t in texts]
        words = list(chain.from_iterable(texts))
        if fresh := [w for w in dict.fromkeys(words) if w not in self.places]:
            counts, pairs, shown = self.aligner.align(fresh)
            self.places.update(zip(fresh, range(len(self.places), len(self.places) + len(fresh))))
            self.counts = np.concatenate([self.counts, counts])
            self.pairs.append(pairs)
            self.texts += shown
        places = np.fromiter(map(self.places.__getitem__, words), np.int32, len(words))
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        start = 0
        for i, size in enumerate(sizes.tolist()):
            mine = places[start : start + size]
            if size and self.counts[mine, 0].all():
                self.digests.append(hashlib.sha256("".join([self.texts[w] for w in mine.tolist()])[:-1].encode()).digest())
                self.words.append(mine)
            else:
                self.digests.append(bytes(32))
                sizes[i] = 0
            start += size
        self.docs.append(ids)
        self.sizes.append(sizes)
        self.n_words += len(words)

    def rows(self) -> Iterator[tuple[int, bytes]]:
        """The runs of pairs by part, and as part -1 the documents with their words and the words' pairs."""
        empty = np.zeros(0, np.int32)
        words, sizes = np.concatenate([empty, *self.words]), np.concatenate(self.sizes)
        keys, pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *self.pairs]), return_inverse=True)
        links = self.counts[:, 4]
        first = np.cumsum(links) - links
        places = np.append(0, np.cumsum(sizes))
        cuts = np.unique(np.append(np.searchsorted(places, np.arange(0, len(words), SORTED_WORDS)), len(sizes))).tolist()
        n_docs = np.zeros(len(keys), np.int64)
        # Each document counts once for each of its pairs.
        for i, j in zip(cuts, cuts[1:]):
            held = np.unique(np.repeat(np.arange(j - i), sizes[i:j]) * len(links) + words[places[i] : places[j]])
            doc, word = np.divmod(held, len(links))
            held = np.unique(np.repeat(doc, links[word]) * len(keys) + pairs[ranges(first[word], links[word])])
            n_docs += np.bincount(held % len(keys), minlength=len(keys))
        part = keys // len(self.aligner.bytes_b) % PARTS
        for i in range(PARTS):
            if len(mine := np.flatnonzero(part == i)):
                yield i, packed(keys[mine], n_docs[mine])
        yield -1, packed(np.concatenate(self.docs), np.frombuffer(b"".join(self.digests), np.uint8), sizes, words, self.counts.ravel(), pairs.astype(np.int32), part.astype(np.int16))


def merged(runs: list[bytes], side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct pairs of some sorted runs, the documents that hold each, and whether it is its first id's highest count."""

    def by_first_id(data: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        keys, counts = unpacked(data)
        first = keys // side
        cuts = [0, *(np.flatnonzero(np.diff(first)) + 1).tolist(), len(keys)]
        for i, j in zip(cuts, cuts[1:]):
            yield int(first[i]), keys[i:j], counts[i:j]

    out = []
    for _, same in groupby(heapq.merge(*map(by_first_id, runs), key=itemgetter(0)), key=itemgetter(0)):
        _, keys, counts = zip(*same)
        keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.bincount(place, weights=np.concatenate(counts)).astype(np.int64)
        out.append((keys, counts, counts == counts.max()))
    return tuple(map(np.concatenate, zip(*out)))


def settled(body: bytes, counts: list[bytes]) -> pd.DataFrame:
    """The result of each document of a block, once the counts of its pairs are back, part by part."""
    ids, digests, sizes, words, stats, pairs, part = unpacked(body)
    stats, back = stats.reshape(-1, 5), np.zeros(len(part), np.int64)
    back[np.argsort(part, kind="stable")] = np.concatenate([np.zeros(0, np.int64), *[unpacked(c)[0] for c in counts]])
    before = np.cumsum(np.append(0, stats[:, 4]))
    per_word = np.column_stack([stats[:, 1:], *[np.diff(np.append(0, np.cumsum(x))[before]) for x in ((back & 1)[pairs], (back >> 1)[pairs])]])
    places = np.append(0, np.cumsum(sizes))
    totals = np.column_stack([np.diff(np.append(0, np.cumsum(column[words]))[places]) for column in per_word.T])
    hexes = digests.tobytes().hex()
    shown = [hexes[64 * i : 64 * i + 64] if size else "" for i, size in enumerate(sizes.tolist())]
    out = pd.DataFrame(totals, columns=["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"])
    return out.assign(doc_id=ids, groups_sha256=shown)[["doc_id", *out.columns, "groups_sha256"]]


def pair_runs(docs: DataFrame, byte_bpe: str, pieces: str) -> tuple[DataFrame, int]:
    """Align the texts; returns their written runs (block, part, data) and the number of pieces."""
    spark = docs.sparkSession
    limit_batches(spark)
    with open(byte_bpe, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tools, task, written = aligner(*files.value), TaskContext.get().partitionId(), 0
        block = Block(tools)
        for batch in chain(batches, [None]):
            if batch is not None:
                block.add(batch["doc"].to_numpy(np.int64), batch["text"])
            if block.docs and (batch is None or block.n_words >= BLOCK_WORDS):
                for part, data in block.rows():
                    yield pd.DataFrame({"block": [(task << 32) + written], "part": [part], "data": [data]})
                block, written = Block(tools), written + 1

    runs = docs.select(doc_order().alias("doc"), "text").mapInPandas(align, "block long, part int, data binary")
    return write_and_read(runs, new_work_dir(spark, "token-pair-runs")), len(Aligner(*files.value).bytes_b)


def merge_pair_runs(runs: DataFrame, side: int) -> tuple[DataFrame, int]:
    """Merge the runs of each part into one (part, data), and return how many groups the blocks make."""

    def merge(batches: Iterator[pd.DataFrame], last: bool) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["part", "slot"]):
            keys, counts, best = merged(list(group["data"]), side)
            yield pd.DataFrame({"part": group["part"][:1], "block": group["slot"][:1], "data": [packed(keys, 2 * counts + best if last else counts)]})

    out = runs.where("part >= 0")
    n = groups = max(1, -(-runs.where("part < 0").count() // FAN_IN))
    while True:
        dealt = out.select("part", F.pmod(F.xxhash64("block"), F.lit(n)).alias("slot"), "data").repartition("part", "slot").sortWithinPartitions("part", "slot")
        out = dealt.mapInPandas(lambda batches, last=n == 1: merge(batches, last), "part int, block long, data binary")
        if n == 1:
            return write_and_read(out.select("part", "data"), new_work_dir(runs.sparkSession, "token-pairs")), groups
        n = -(-n // FAN_IN)


def token_pairs(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """The pairs of token ids (a, b) that are linked anywhere, in how many documents, and whether that is a's highest count."""
    runs, side = pair_runs(docs, byte_bpe, pieces)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for keys, counts in (unpacked(data) for batch in batches for data in batch["data"]):
            yield pd.DataFrame({"a": keys // side, "b": keys % side, "documents": counts >> 1, "best": counts & 1 == 1})

    # A word of texts that are left out brings pairs that no document holds.
    return merge_pair_runs(runs, side)[0].mapInPandas(rows, "a long, b long, documents long, best boolean").where("documents > 0")


def align_tokenizers(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Return for each document how its tokens under two tokenizers align.

    `byte_bpe` is the path of a byte-level tokenizer in JSON (side a), `pieces`
    that of a piece model with byte fallback (side b), which adds a space in
    front; side a reads the text with that space. Returns doc_id, the numbers of
    tokens n_a and n_b, groups and links, n_best (links whose pair is in as many
    documents as any pair of its a token), count_sum (documents per pair, summed
    over the links) and the SHA-256 of the groups, written as `a1,a2|b1;a3|b2`.
    Null and empty texts, and those that the tokens of either side don't spell
    exactly, have zeros and an empty digest. Rows that share an id, or have none,
    are documents of their own. Other columns are not read.
    """
    runs, side = pair_runs(docs, byte_bpe, pieces)
    pairs, groups = merge_pair_runs(runs, side)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["part", "slot"]):
            table = int(np.flatnonzero(group["block"] < 0)[0])
            keys, counts = unpacked(group["data"][table])
            for block, data in zip(group["block"].tolist(), group["data"]):
                if block >= 0:
                    found = counts[np.searchsorted(keys, unpacked(data)[0])]
                    yield pd.DataFrame({"block": [block], "part": group["part"][:1], "data": [packed(found)]})

    slots = F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))
    copies = pairs.select("part", F.explode(slots).alias("slot"), F.lit(-1).cast("long").alias("block"), "data")
    both = runs.where("part >= 0").select("part", F.pmod(F.xxhash64("block"), F.lit(groups)).alias("slot"), "block", "data").union(copies)
    counts = both.repartition("part", "slot").sortWithinPartitions("part", "slot").mapInPandas(look_up, "block long, part int, data binary")

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["block"]):
            yield settled(group["data"][0], list(group["data"][1:]))

    blocks = runs.where("part < 0").select("block", "part", "data").union(counts).repartition("block").sortWithinPartitions("block", "part")
    out = blocks.mapInPandas(settle, RESULT)
    return out.withColumn("doc_id", F.when(F.col("doc_id") < NO_ID, F.col("doc_id")))
