"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text recognises every substring of that text.
Reading a document through it cuts the document into phrases, each the longest
match with the labelled text; the language whose text needs the fewest phrases
for the document wins. The automata are tables, so whole batches of documents
are read through them side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlife.llm.textops import limit_batches, slices

# Labelled text per language: so many documents are drawn, and their text is
# used until it has this many characters. No single document gives more.
SAMPLE_DOCS = 64
SAMPLE_CHARS = 60_000
# Documents are read in pieces of this many letters, each a new start of the parse.
PIECE = 512
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point: itself if it is a letter, else a space."""
    codes = np.full(0x110000, 32, np.int32)
    letters = [i for i in range(0x110000) if chr(i).isalpha()]
    codes[letters] = letters
    return codes


def letters_of(text: str) -> np.ndarray:
    """Lower-case letters of a text with one space for whatever stands between them, and one at each end."""
    codes = letter_codes()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    return codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of `codes`."""
    moves, link, length, last = [{}], [-1], [0], 0
    for code in codes:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state >= 0:
            target = moves[state][code]
            if length[target] != length[state] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state >= 0 and moves[state].get(code) == target:
                    moves[state][code] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        last = new
    return moves


class PhraseTable:
    """A suffix automaton as one table: where no match goes on, a new phrase starts.

    Every state has a base of its own, and its move by a letter is stored at base
    plus letter, where the states' moves interlock. An entry holds the letter,
    which tells a state's own moves from those of others, and the next state's
    base. The table so grows with the learned text, not with its alphabet.
    """

    def __init__(self, letters: np.ndarray, width: int):
        moves = suffix_automaton(letters.tolist())
        size = 1 << (2 * sum(map(len, moves)) + width).bit_length()
        self.mask = mask = size - 1
        taken, bases, base = bytearray(size), {}, 0
        # States with many moves are placed while there is room.
        for state in sorted(range(len(moves)), key=lambda s: -len(moves[s])):
            # This walk meets every base once; `taken` marks stored moves by 1 and used bases by 2.
            while taken[base] & 2 or any(taken[base + letter & mask] & 1 for letter in moves[state]):
                base = base * 5 + 0x9E3779B1 & mask
            bases[state] = base
            taken[base] |= 2
            for letter in moves[state]:
                taken[base + letter & mask] |= 1
        self.table = np.full(size, -1, np.int64)
        for state, row in enumerate(moves):
            for letter, target in row.items():
                self.table[bases[state] + letter & mask] = letter << 32 | bases[target]
        self.root = bases[0]
        self.start = np.full(width, self.root, np.int64)
        for letter, state in moves[0].items():
            self.start[letter] = bases[state]

    def phrases(self, pieces: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Phrases in each column of `pieces`, whose lengths fall from left to right."""
        at, count = np.full(pieces.shape[1], self.root, np.int64), np.ones(pieces.shape[1], np.int32)
        for letters, n in zip(pieces, np.searchsorted(-lengths, -np.arange(len(pieces)), "left")):
            move = self.table[at[:n] + letters[:n] & self.mask]
            ended = move >> 32 != letters[:n]
            count[:n] += ended
            at[:n] = np.where(ended, self.start[letters[:n]], move & 0xFFFFFFFF)
        return count


class LanguageModel:
    def __init__(self, texts: dict[str, str]):
        self.languages = sorted(texts)
        learned = [letters_of(texts[lang]) for lang in self.languages]
        alphabet = np.unique(np.concatenate([np.array([32], np.int32), *learned]))
        # The column of each code point; letters that no labelled text has share the last one.
        self.column = np.full(0x110000, len(alphabet), np.int16 if len(alphabet) < 2**15 else np.int32)
        self.column[alphabet] = np.arange(len(alphabet))
        self.tables = [PhraseTable(self.column[codes], len(alphabet) + 1) for codes in learned]

    def phrase_counts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Letters and spaces of each text, and its phrases by language."""
        codes = [letters_of(t) for t in texts]
        sizes = np.array([len(c) if (c != 32).any() else 0 for c in codes])
        owner = np.repeat(np.arange(len(texts)), -(-sizes // PIECE))
        parts = [c[i : i + PIECE] for c, n in zip(codes, sizes) for i in range(0, n, PIECE)]
        counts = np.zeros((len(texts), len(self.tables)))
        if parts:
            lengths = np.array([len(p) for p in parts])
            order = np.argsort(-lengths, kind="stable")
            pieces = np.zeros((len(parts), PIECE), np.int32)
            for row, i in enumerate(order):
                pieces[row, : lengths[i]] = self.column[parts[i]]
            pieces = np.ascontiguousarray(pieces.T)
            for k, table in enumerate(self.tables):
                counts[:, k] = np.bincount(owner[order], table.phrases(pieces, lengths[order]), len(texts))
        return sizes, counts

    def predict(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """The language with the fewest phrases per letter and its share of the odds; ties go to the first by name."""
        sizes, counts = self.phrase_counts(texts)
        for size, row in zip(sizes, counts):
            if not size or not self.languages:
                yield UNKNOWN, 0.0
            else:
                best = int(np.argmin(row / size))
                yield self.languages[best], float(1 / np.exp(row[best] - row).sum())


def labelled_text(labelled: DataFrame, sample_docs: int, sample_chars: int) -> dict[str, str]:
    """A bounded sample of text by language: whole documents in a random order, long ones last."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("is_long", F.xxhash64("doc_id"), "doc_id"))
    ids = usable.select("doc_id", "lang", (F.length("text") > sample_chars // 8).alias("is_long")).withColumn("rank", rank)
    # At most `sample_docs` ids per language are broadcast, and the same few texts collected.
    drawn = F.broadcast(ids.where(F.col("rank") <= sample_docs).select("doc_id", "lang", "rank"))
    rows = usable.select("doc_id", "lang", "text").join(drawn, ["doc_id", "lang"]).select("lang", "rank", F.substring("text", 1, sample_chars).alias("text")).collect()
    texts: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.rank)):
        if len(texts.get(row.lang, "")) < sample_chars:
            texts[row.lang] = texts.get(row.lang, "") + " " + row.text
    return texts


def identify_language(
    docs: DataFrame, labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_chars: int = SAMPLE_CHARS, text: Column | None = None
) -> DataFrame:
    """Return the documents with `language`, a struct of lang and score (0 to 1).

    `labelled` has doc_id, text and lang; at most `sample_docs` documents and
    about `sample_chars` characters per language are learned. Whole texts are
    read. Null texts and texts without a letter are `und` with score 0, as is
    everything if nothing is labelled. `language` replaces a column of that name.
    """
    limit_batches(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(LanguageModel(labelled_text(labelled, sample_docs, sample_chars)))

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        return pd.DataFrame([row for part in slices(texts) for row in model.value.predict(texts[part])], columns=["lang", "score"])

    return docs.withColumn("language", predict(F.col("text") if text is None else text))
