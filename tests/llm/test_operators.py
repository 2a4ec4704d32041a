"""Corpus operators on small invented documents, with odd rows, against brute force."""

from __future__ import annotations

import itertools
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlife.llm import decontamination, fingerprints, language_id, line_dedup, mixing, near_dedup, quality, repeats, substring_dedup, toxicity, url_filter

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, size string"
WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "pra", "sti") for b in ("ran", "del", "fos", "gim", "tup", "vex")]


def prose(seed: int, n: int, words=WORDS) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + ("." if i % 8 == 7 else "") for i in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null ids and texts, an empty text, repeated rows, a long text, and columns named like inner ones."""
    base = prose(1, 80)
    texts = {1: base, 2: base, 3: base.replace("baran", "baren", 1), 4: prose(2, 60), 5: None, 6: "", 7: " \n\t", 8: "short", 9: prose(3, 30_000), None: base}
    rows = [(i, t, "en", None if i == 4 else "s", 0, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (4, 0, 1), (None, 1, 1), (99, 0, 1)], "doc_id long, quality int, toxic int")


def operators(labels):
    return {
        "mix": lambda d: mixing.mix_sources(d),
        "leaks": lambda d: decontamination.find_benchmark_passages(d, d.select(F.col("doc_id").alias("item_id"), "text").where("doc_id in (4, 5)")),
        "language": lambda d: language_id.identify_language(d, d),
        "toxicity": lambda d: toxicity.score_toxicity(d, d, labels),
        "judged": lambda d: quality.judge_quality(d, d, labels, F.col("source"), F.col("lang")),
        "repeats": substring_dedup.remove_repeated_passages,
        "lines": line_dedup.remove_repeated_lines,
    }


@pytest.mark.parametrize("added", ["mix", "leaks", "language", "toxicity", "judged", "repeats", "lines"])
def test_odd_rows_and_columns_pass_through_and_empty_tables_stay_empty(odd_docs, labels, added):
    apply = operators(labels)[added]
    rows = apply(odd_docs).collect()
    assert len(rows) == 11 and all(r.doc == "x" and r.size == "y" and r[added] is not None for r in rows)
    assert apply(odd_docs.where("doc_id = 77")).count() == 0


def test_repeats_go_and_first_texts_stay(odd_docs):
    for clean in (substring_dedup.remove_repeated_passages, line_dedup.remove_repeated_lines):
        texts = {r.doc_id: r.text for r in clean(odd_docs).collect()}
        assert texts[1] == prose(1, 80) and texts[4] == prose(2, 60) and texts[9] == prose(3, 30_000)
        assert len(texts[2]) < 60 and len(texts[None]) < 60 and texts[5] is None and texts[6] == "" and texts[8] == "short"


def test_passages_are_found_at_any_offset_and_in_scripts_without_spaces():
    """The Chinese texts are random characters, made up for the test."""
    rng = random.Random(8)
    chinese = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(200)) for _ in range(3)]
    stopped = "。".join(chinese[0][i : i + 20] for i in range(0, 200, 20))
    english = [prose(seed, 80).replace(".", "") for seed in (30, 31, 32)]
    for passage, other, third, words in ((*english, 80), (*chinese, 100), (stopped, *chinese[1:], 100)):
        space = " " if " " in passage else ""
        for n in range(13):
            before = space.join((third.split() if space else third)[: 5 + n])
            seen = substring_dedup.run_hashes(pd.Series([other + space + passage]))[0]
            text, _, _, removed = substring_dedup.without_repeats(before + space + passage, seen)
            assert removed >= words - 12 and text.startswith(before)
            assert substring_dedup.without_repeats(other + space + passage, seen)[0] == ""


def test_short_lines_go_with_the_long_lines_next_to_them(spark):
    a, b, c, d = (prose(i, 12) for i in range(20, 24))
    texts = {
        1: f"Title.\n{a}\n\nYes.\n{b}\nThe end.", 2: f"Title.\n{a}\n\nYes.\n{b}\nThe end.", 3: f"Title.\n{c}\nYes.\n{d}",
        4: f"{prose(24, 12)}\nYes.\n{a}\nThe end.", 5: "Yes.\nThe end.", 6: "Yes.\nNo.", 7: f"New.\n{a}",
    }
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    left = {2: "", 4: f"{prose(24, 12)}\nYes.", 5: "", 7: "New."}
    assert {i: r.text for i, r in found.items()} == texts | left
    assert found[2].lines.n_removed == 6 and found[3].lines.n_removed == 0


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(5), []
    for group in range(12):
        words = prose(group, 70).split()
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(70)] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(66)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = [*enumerate(texts), (100, None), (101, ""), (None, texts[0])]
    found = {r.doc_id: r for r in near_dedup.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i].component_id for i in range(len(texts))] == group
    assert found[100].kept and found[101].kept and found[100].n_shingles == 0 and found[None].kept


def test_members_near_the_first_one_are_not_compared_again(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 10)
    # Bucket 1 has 200 numbers near its first one and 15 others, bucket 2 is small, and in bucket 3 all are near.
    values = {i: i % 7 if i < 200 else 100 * i for i in range(215)}
    buckets = spark.createDataFrame([*[(1, i) for i in values], (2, 3), (2, 205), *[(3, i) for i in range(50)]], "key long, id long")
    members = spark.createDataFrame(list(values.items()), "id long, value long")
    dealt, near = repeats.deal_into_blocks(buckets, members, "value", lambda a, b: F.abs(a - b) <= 6)
    assert {(r.id, r.head) for r in near.collect()} == {(i, 0) for i in range(1, 200)}
    groups = {}
    for r in dealt.collect():
        groups.setdefault((r.key, r.i, r.j), []).append((r.own, r.id))
    met = [(key, *sorted((a[1], b[1]))) for (key, i, j), g in groups.items() for a, b in itertools.combinations(g, 2) if i == j or a[0] != b[0]]
    assert len(met) == len(set(met)) and {m for m in met if m[0] != 1} == {(2, 3, 205)}
    assert {m[1:] for m in met if m[0] == 1} == {(a, b) for a, b in itertools.combinations(values, 2) if b >= 200}


def test_large_groups_of_near_copies_equal_brute_force(spark, monkeypatch):
    base = [prose(i, 60).split() for i in range(2)]
    rng, texts = random.Random(9), []
    for i in range(70):
        words = list(base[i % 5 == 4])
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(60)] = f"w{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lines = spark.createDataFrame([(i, f"{t}\n{t[5:200]}") for i, t in enumerate(texts)], "doc_id long, text string")
    results = []
    for block in (4, 10_000):
        monkeypatch.setattr(repeats, "BLOCK", block)
        results.append((sorted(map(tuple, near_dedup.group_near_duplicates(docs).collect())), sorted((r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(lines, 8).collect())))
    assert results[0] == results[1]
    sets = [{" ".join(t.split()[i : i + 5]) for i in range(56)} for t in texts]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(group[:], 2):
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert [r[2] for r in results[0][0]] == group and len(set(group)) < 60
    long = {}
    for i, t in enumerate(texts):
        for line in (t, t[5:200].strip()):
            long.setdefault(line, (i, line_dedup.line_hash(line)))
    gone = {a for a in long for b in long if long[b] < long[a] and line_dedup.within_edits(a, b, 8)}
    kept = {line for _, text in results[0][1] for line in map(str.strip, text.split("\n")) if line}
    assert kept == set(long) - gone


def test_edit_distance_and_lookups_equal_the_full_matrix():
    rng = random.Random(3)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(0, 14)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(b))
            b[at : at + rng.randint(0, 1)] = rng.choice(["", "a", "b"])
        b, row = "".join(b), list(range(len(b) + 1))
        for i, x in enumerate(a):
            new = [i + 1]
            for j, y in enumerate(b):
                new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (x != y)))
            row = new
        assert all(line_dedup.within_edits(a, b, t) == (row[-1] <= t) for t in (1, 2, 3))
        if row[-1] <= 2 and min(len(a), len(b)) >= 6:
            keys = [set(line_dedup.lookup_keys([t], 2)[0].tolist()) for t in (a, b)]
            assert keys[0] & keys[1]


def test_passage_search_equals_brute_force(spark):
    items = {str(i): prose(50 + i, n).replace(".", "").split() for i, n in enumerate((3, 13, 20, 40))}
    docs = {i: f"{prose(i, 40)} {' '.join(items[str(i % 4)][: 6 + 5 * i])} {prose(90 + i, 300 * (i % 2))}" for i in range(8)}
    bench = spark.createDataFrame([(k, " ".join(v).upper()) for k, v in items.items()], "item_id string, text string")
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for table_words in (100_000, 10):
        found = {r.doc_id: r.leaks for r in decontamination.find_benchmark_passages(frame, bench, table_words=table_words).collect()}
        for i, text in docs.items():
            words, hit, ids = text.replace(".", " ").split(), set(), set()
            for k, item in items.items():
                for s in range(max(1, len(item) - 12)):
                    window = item[s : s + 13]
                    for at in range(len(words)):
                        if words[at : at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            ids.add(k)
            assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(words), len(hit), sorted(ids))
            assert found[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_long_and_nameless_benchmark_items_are_searched_in_blocks(spark):
    long, nameless = prose(70, 90).replace(".", ""), prose(71, 15).replace(".", "")
    words = long.split()
    # The last window starts in the last part of the long item; text 2 spans two parts, text 4 repeats text 3.
    texts = {1: " ".join(words[-13:]), 2: " ".join(words[15:50]), 3: f"{nameless} {prose(72, 9)}", 4: f"{nameless} {prose(72, 9)}", 5: None, 6: prose(73, 40)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bench = spark.createDataFrame([("long", long), (None, nameless), ("none", None), ("empty", "")], "item_id string, text string")
    for table_words in (100_000, 20):
        found = {r.doc_id: (r.leaks.n_hit, r.leaks["items"]) for r in decontamination.find_benchmark_passages(docs, bench, table_words=table_words).collect()}
        assert found == {1: (13, ["long"]), 2: (35, ["long"]), 3: (15, []), 4: (15, []), 5: (0, []), 6: (0, [])}


def test_phrases_equal_a_search_for_substrings():
    """The second language is random Chinese characters, made up for the test."""
    rng = random.Random(6)
    texts = {"aa": prose(80, 300), "zz": "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(6000))}
    model = language_id.LanguageModel(texts)
    assert all(table.table.nbytes < 2_000_000 for table in model.tables)
    learned = ["".join(map(chr, language_id.letters_of(texts[lang]))) for lang in model.languages]
    samples = [prose(81, 400), prose(80, 40), texts["zz"][50:90] + " x " + texts["zz"][7:20], "Ωmega", "", "12"]
    sizes, counts = model.phrase_counts(samples)
    for text, size, row in zip(samples, sizes, counts):
        letters = "".join(map(chr, language_id.letters_of(text))) if size else ""
        for known, count in zip(learned, row):
            phrases = 0
            for piece in (letters[i : i + language_id.PIECE] for i in range(0, len(letters), language_id.PIECE)):
                phrases, match = phrases + 1, ""
                for letter in piece:
                    if match + letter in known:
                        match += letter
                    else:
                        phrases, match = phrases + 1, letter if letter in known else ""
            assert count == phrases


def test_mix_meets_capped_targets(spark):
    rows = [(i, prose(i, 20 + i % 7), "abcd"[min(3, i % 11)] if i % 13 else None) for i in range(300)]
    out = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).select("doc_id", "source", "mix.*").collect()
    by = {}
    for r in out:
        assert 0 <= r.taken <= 2 * r.size
        by.setdefault(r.source, []).append(r)
    sizes = {s: sum(r.size for r in rs) for s, rs in by.items()}
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    targets, full = {}, set()
    while len(targets) < 5 or any(targets[s] > 2 * sizes[s] for s in sizes):
        full |= {s for s in targets if targets[s] > 2 * sizes[s]}
        rest = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        targets = {s: 2 * sizes[s] if s in full else rest * w / sum(v for k, v in weights.items() if k not in full) for s, w in weights.items()}
    for s, rs in by.items():
        assert rs[0].target == pytest.approx(targets[s]) and sum(r.taken for r in rs) == pytest.approx(targets[s], abs=1)


def test_classifiers_on_held_out_texts(spark):
    """The labels and the insult stem `zork` are made up for the test."""
    other = [w[::-1] for w in WORDS]
    rows = []
    for i in range(400):
        text = prose(i, 60, other if i % 2 else WORDS)
        text = f"{text} zork{WORDS[i % 9]} zork{WORDS[i % 5]} zorking" if i % 4 == 0 else text
        text = text.replace(" ", "*** ") if i % 5 == 0 else text
        rows.append((i, text, "xx" if i % 2 else "yy", "s", int(i % 4 == 0), int(i % 5 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, toxic int, quality int").repartition(4).cache()
    known = docs.where("doc_id < 300")
    out = toxicity.score_toxicity(docs, known, known.select("doc_id", "toxic"))
    out = language_id.identify_language(out, known)
    out = quality.judge_quality(out, known, known.select("doc_id", "quality"), F.col("source"), F.col("lang")).where("doc_id >= 300").collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in out) >= 95
    assert sum(r.language.lang == r.lang for r in out) >= 98 and sum(r.judged.kept == r.quality for r in out) >= 98


def test_fingerprints_estimate_generalised_jaccard(spark):
    a, b = "one one two three four five six seven eight " * 3, "one two three four nine ten six seven eight " * 3
    rows = fingerprints.fingerprint_texts(spark.createDataFrame([(1, a), (2, b), (3, a), (4, "")], "id long, text string"), ["id"], samples=200).collect()
    drawn = {r.id: r.samples for r in rows}
    assert drawn[1] == drawn[3] and 4 not in drawn
    share = sum(x == y for x, y in zip(drawn[1], drawn[2])) / 200
    assert share == pytest.approx(21 / 33, abs=0.12)


def test_urls(spark):
    rules = (("net", "/", "block"), ("ok.net", "/en/", "allow"))
    urls = {
        "https://a.OK.net/en/1?q": ("a.ok.net", "/en/1", "ok.net/en/", "allow"), "http://ok.net": ("ok.net", "", None, "allow"),
        "http://b.net/x": ("b.net", "/x", "net/", "block"), "http://free-bets.org/": ("free-bets.org", "/", None, "block"),
        "http://alphabet.org/freedom": ("alphabet.org", "/freedom", None, "allow"), "http://casino.org": ("casino.org", "", None, "block"),
        "http://find.org/s?q=Porn": ("find.org", "/s", None, "block"), "http://find.org/#casino": ("find.org", "/", None, "block"),
        "casino.org/x": ("", "", None, "block"), "no-scheme.net/": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    found = url_filter.filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules=rules).collect()
    assert {r.url: (r.judged.host, r.judged.path, r.judged.rule, r.judged.verdict) for r in found} == urls
