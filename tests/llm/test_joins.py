"""Similarity join, tokenizer alignment and periodic runs on small invented texts, with odd rows, against brute force."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from fleetlife.llm import jaccard_join, periodic_runs, tokenizer_alignment

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu") for b in ("ran", "del", "fos", "gim", "tup")]


def brute_components(texts: dict[int, str | None], percent: int) -> dict[int, tuple[int, int]]:
    """Set size and smallest connected id of each document."""
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in words.items()}
    group = {i: i for i in texts}
    for i, a in sets.items():
        for j, b in sets.items():
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


@pytest.mark.parametrize("region_shingles", [2_000_000, 400])
def test_similarity_join_equals_brute_force(spark, region_shingles):
    """Groups drift away from their first text, and all share a passage, so regions overlap; small regions are dealt into blocks."""
    rng, texts = random.Random(4), {}
    common = [rng.choice(WORDS) for _ in range(25)]
    for group in range(9):
        words = [rng.choice(WORDS) for _ in range(rng.randint(20, 90))]
        for _ in range(rng.choice([1, 3, 12, 25])):
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            texts[len(texts)] = " ".join(words + common)
    texts |= {500: None, 501: "", 502: "one", 503: "ONE", 504: "one two", 505: texts[0]}
    rows = [(i, t, 1.0, "x") for i, t in texts.items()] + [(None, texts[0], 1.0, "x"), (502, "one", 2.0, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, distance double, pivot string").repartition(5)
    found = jaccard_join.join_similar(docs, region_shingles=region_shingles).collect()
    assert len(found) == len(rows)
    want = brute_components(texts, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == want
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert jaccard_join.join_similar(docs.where("doc_id = -1")).count() == 0


def test_an_id_with_two_texts_keeps_the_links_of_both(spark):
    a, b = (" ".join(random.Random(i).choices(WORDS, k=60)) for i in (1, 2))
    rows = [(1, a), (2, a), (2, b), (3, b + " more"), (4, "other words only")]
    found = jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (2, 1), (3, 1), (4, 4)]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_alignment(tools, text: str | None):
    """The groups of a text that is encoded whole; None if a side doesn't spell it."""
    spaced = " " + (text or "")
    a, b = tools.a.encode(spaced, add_special_tokens=False).ids, tools.b.encode(text or "")
    sides = [[tools.bytes_a[t] for t in a], [tools.bytes_b[t] for t in b]]
    if not text or any(b"".join(side) != spaced.encode() for side in sides):
        return None
    ends = [[sum(map(len, side[: i + 1])) for i in range(len(side))] for side in sides]
    cuts, groups = sorted(set(ends[0]) & set(ends[1])), []
    for low, high in zip([0, *cuts], cuts):
        groups.append(([t for t, e in zip(a, ends[0]) if low < e <= high], [t for t, e in zip(b, ends[1]) if low < e <= high]))
    return groups


@pytest.mark.parametrize("block_words, fan_in", [(1_000_000, 64), (30, 2)])
def test_alignment_equals_brute_force(spark, tokenizers, monkeypatch, block_words, fan_in):
    """Small blocks and a small fan-in merge the runs in several passes."""
    monkeypatch.setattr(tokenizer_alignment, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(tokenizer_alignment, "FAN_IN", fan_in)
    monkeypatch.setattr(tokenizer_alignment, "SORTED_WORDS", 7)
    rng = random.Random(9)
    odd = [None, "", " ", "a", "  two  spaces ", "line\nend \n next\ttab", "<|endoftext|> <s> </s>", "übergrößen naïve 漢字かな 😀😀", "low ▁ line", "it's 12345, isn't it?", " x   y", "A\x00B", "x" * 300]
    texts = odd + [" ".join(rng.choices(WORDS + ["the", "and,", "of.", "unbelievable"], k=rng.randint(1, 40))) for _ in range(30)] + odd[-4:]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "a", "x")], "doc_id long, text string, part string").repartition(3)
    with open(tokenizers[0], encoding="utf-8") as a, open(tokenizers[1], "rb") as b:
        tools = tokenizer_alignment.Aligner(a.read(), b.read())
    groups = [brute_alignment(tools, t) for t in [*texts, "a"]]
    links = [[(x, y) for a, b in g or [] for x in a for y in b] for g in groups]
    counts = Counter(pair for held in links for pair in set(held))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    found = {r.doc_id: r[1:] for r in tokenizer_alignment.align_tokenizers(docs, *tokenizers).collect()}
    assert len(found) == len(texts) + 1 and any(g is None for g in groups[3:])
    for i, g, held in zip([*range(len(texts)), None], groups, links):
        shown = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g or [])
        sizes = (sum(len(a) for a, _ in g or []), sum(len(b) for _, b in g or []), len(g or []), len(held))
        assert found[i] == (*sizes, sum(counts[p] == best[p[0]] for p in held), sum(counts[p] for p in held), hashlib.sha256(shown.encode()).hexdigest() if g else "")
    pairs = tokenizer_alignment.token_pairs(docs, *tokenizers).collect()
    assert {(r.a, r.b): (r.documents, r.best) for r in pairs} == {p: (n, n == best[p[0]]) for p, n in counts.items()}
    assert tokenizer_alignment.align_tokenizers(docs.where("doc_id = -1"), *tokenizers).count() == 0


def brute_runs(words: list[str], min_words: int, min_periods: int) -> set[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // min_periods + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(min_words, min_periods * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return {(start, length, period) for (start, length), period in found.items()}


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(1500):
        words = rng.choices("abcdefghijklmnopqrstuvwxyz"[: rng.choice([1, 2, 3, 5, 26])], k=rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            at, period = rng.randint(0, len(words)), rng.randint(1, 6)
            words[at:at] = (rng.choices("abcdef", k=period) * rng.randint(2, 8))[: -rng.randint(1, period)]
        least = rng.choice([2, 6]), rng.choice([2, 3, 4])
        n, runs, text = periodic_runs.periodic_runs("\n ".join(words), *least)
        want = brute_runs(words, *least)
        assert n == len(words) and [(r["start"], r["period"], r["length"]) for r in runs] == sorted((s, p, n) for s, n, p in want)
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_odd_rows(spark):
    """The long text says 5,000 words four times."""
    long = " ".join([f"w{i}" for i in range(5_000)] * 4)
    texts = [None, "", " \t", "so so so so so so what", "so so so so so so what", long]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, runs string, periodic string")
    found = {r.doc_id: (r.runs, r.periodic.n_words, [tuple(x) for x in r.periodic.runs], r.periodic.text) for r in periodic_runs.find_periodic_runs(docs).collect()}
    assert found[0] == ("x", 0, [], None) and found[1] == found[2] == ("x", 0, [], "")
    assert found[3] == found[4] == ("x", 7, [(0, 6, 1)], "so what")
    assert found[5] == ("x", 20_000, [(0, 20_000, 5_000)], long[: len(long) // 4])
    assert periodic_runs.find_periodic_runs(docs.where("doc_id = -1")).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.find_periodic_runs(docs, min_periods=1)


def test_hashes_after_their_first_document_equal_brute_force(spark):
    """One hash is in every document, and batches of three rows cut through its group."""
    from fleetlife.llm.repeats import seen_before

    rng = random.Random(2)
    held = {doc: {0, *rng.sample(range(1, 40), 6)} for doc in range(60)}
    rows = [(doc, h) for doc, hashes in held.items() for h in hashes] + [(7, 0)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        found = {r.doc: (sorted(set(r.hashes)), sorted(r.firsts)) for r in seen_before(spark.createDataFrame(rows, "doc long, hash long").repartition(4)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    first = {h: min(doc for doc, hashes in held.items() if h in hashes) for h in range(40) if any(h in hashes for hashes in held.values())}
    want = {doc: sorted(h for h in hashes if first[h] < doc) for doc, hashes in held.items()}
    assert found == {doc: (hashes, sorted({first[h] for h in hashes})) for doc, hashes in want.items() if hashes}
