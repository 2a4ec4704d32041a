"""Remove passages that an earlier document has already, by sliding spans of sentences.

Texts are cut into pieces after each sentence and after every word whose hash
meets a condition, so equal passages are cut alike wherever they stand. Every run
of a few consecutive pieces is hashed, starting at each piece in turn. A run that
also stands in an earlier document, or earlier in the same one, is a repeat, and
every piece under a repeat is removed. The first document that has a passage
keeps it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.repeats import seen_before
from fleetlife.llm.shingles import running_sums, runs_between
from fleetlife.llm.textops import doc_order, limit_batches, mix64

# In scripts without spaces each character is a word of its own, but counts for
# less: lengths are in quarters of a word.
WORD, IDEOGRAPH, LETTER, END, SPACE = 4, 2, 1, 8, 16
# A run has at least so many pieces and quarters of a word, a piece at most so many quarters.
RUN_PIECES, RUN_LENGTH, PIECE_LENGTH = 3, 15 * WORD, 12 * WORD


def character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, WORD, np.uint8)
    for first, last in ((0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)):
        kinds[first : last + 1] = IDEOGRAPH
    for first, last in ((0x0E00, 0x0EFF), (0x0F00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF)):  # Thai and Lao, Tibetan, Burmese, Khmer
        kinds[first : last + 1] = LETTER
    kinds[[ord(c) for c in ".!?。．！？｡؟۔।॥።။៕།"]] = END
    kinds[[i for i in range(0x3001) if chr(i).isspace()]] = SPACE
    return kinds


KINDS = character_kinds()


def pieces(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces of a text start, as characters and as words, with the end of the last; the hashes and lengths of the words."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = KINDS[codes]
    inked = np.flatnonzero(kinds != SPACE)
    if not len(inked):
        return np.array([0, len(text)]), np.zeros(2, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    feeds, kinds, codes = np.flatnonzero(codes == ord("\n")), kinds[inked], codes[inked]
    alone, end = kinds < WORD, kinds == END
    starts = np.append(True, (np.diff(inked) > 1) | alone[1:] | ((alone | end)[:-1] & ~end[1:]))
    first = np.flatnonzero(starts)
    bounds = np.append(first, len(inked))
    hashes = runs_between(running_sums(mix64(codes.astype(np.uint64) + np.uint64(1))), first, bounds[1:])
    lengths = np.minimum(kinds[first], WORD).astype(np.int64)
    # The rarer cuts between short words keep pieces about equally long in all scripts.
    cut = (hashes & (16 // lengths - 1).astype(np.uint64)) == 0
    cut |= end[bounds[1:] - 1]
    lines = np.searchsorted(inked[first], feeds)
    cut[lines[lines > 0] - 1] = True
    # Pieces that are still too long are cut at equal distances from the last cut.
    ends = np.cumsum(lengths)
    before = ends - lengths
    origin = before[np.maximum.accumulate(np.where(np.append(True, cut[:-1]), np.arange(len(cut)), 0))]
    cut |= (ends - origin) // PIECE_LENGTH > (before - origin) // PIECE_LENGTH
    cut[-1] = True
    words = np.append(0, np.flatnonzero(cut) + 1)
    return np.concatenate([[0], inked[first[words[1:-1]]], [len(text)]]), words, hashes, lengths


def runs(words: np.ndarray, hashes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each run of pieces, and where it starts and ends; one run starts at each piece, and one ends with the text."""
    n, sums = len(words) - 1, np.append(0, np.cumsum(lengths))[words]
    starts = np.arange(n)
    ends = np.maximum(np.searchsorted(sums, sums[:-1] + RUN_LENGTH), starts + RUN_PIECES)
    starts = starts[ends <= n]
    ends = ends[: len(starts)]
    if len(ends) and ends[-1] < n:
        last = min(np.searchsorted(sums, sums[-1] - RUN_LENGTH, "right") - 1, n - RUN_PIECES)
        starts, ends = np.append(starts, last), np.append(ends, n)
    return runs_between(running_sums(hashes), words[starts], words[ends]).view(np.int64), starts, ends


def run_hashes(texts: pd.Series) -> pd.Series:
    return pd.Series([np.unique(runs(*pieces(t or "")[1:])[0]) for t in texts])


def without_repeats(text: str | None, seen: np.ndarray | None) -> tuple[str | None, int, int, int]:
    """The text without pieces under repeated runs; how many pieces it had, and the pieces and words removed."""
    if not text:
        return text, 0, 0, 0
    places, words, word_hashes, lengths = pieces(text)
    hashes, starts, ends = runs(words, word_hashes, lengths)
    repeated = np.ones(len(hashes), bool)
    repeated[np.unique(hashes, return_index=True)[1]] = False
    if seen is not None:
        repeated |= np.isin(hashes, seen)
    if not repeated.any():
        return text, len(words) - 1, 0, 0
    depth = np.zeros(len(words), np.int64)
    np.add.at(depth, starts[repeated], 1)
    np.add.at(depth, ends[repeated], -1)
    gone = np.cumsum(depth[:-1]) > 0
    kept = "".join(text[places[i] : places[i + 1]] for i in np.flatnonzero(~gone))
    return kept, len(gone), int(gone.sum()), int(lengths[np.repeat(gone, np.diff(words))].sum()) // WORD


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Return the documents with the repeated passages cut out of `text`, and `repeats`,
    a struct of n_sentences, n_removed, words_removed and first_docs.

    n_sentences and n_removed count the pieces into which sentences are cut. Two
    ideographs or kana, or four letters of another script without spaces, count
    as a word.

    first_docs lists the documents that keep the removed passages (their first
    ones; the document itself is not listed). Documents count as earlier by
    doc_id, those without an id last; rows that share an id are one document.
    Null texts stay null; a copy of an earlier document loses all its runs.
    `repeats` replaces a column of that name.
    """
    limit_batches(docs.sparkSession)
    columns = [c for c in docs.columns if c != "repeats"]
    found = docs.select(doc_order().alias("doc"), F.explode(F.pandas_udf(run_hashes, "array<long>")("text")).alias("hash"))
    earlier = seen_before(found)

    @F.pandas_udf("text string, n_sentences int, n_removed int, words_removed long")
    def cleaned(texts: pd.Series, seen: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_repeats(t, s) for t, s in zip(texts, seen)], columns=["text", "n_sentences", "n_removed", "words_removed"])

    joined = docs.select(F.struct(*columns).alias("d"), doc_order().alias("doc")).join(earlier, "doc", "left")
    joined = joined.select("d", "firsts", cleaned("d.text", "hashes").alias("new"))
    first_docs = F.array_sort(F.coalesce("firsts", F.array().cast("array<long>")))
    return joined.select(
        *[F.col("new.text").alias(c) if c == "text" else F.col("d")[c].alias(c) for c in columns],
        F.struct("new.n_sentences", "new.n_removed", "new.words_removed", first_docs.alias("first_docs")).alias("repeats"),
    )
