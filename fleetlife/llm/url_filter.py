"""URL filter: a weighted vocabulary searched with an Aho-Corasick automaton.

One pass over the whole URL finds every term of the vocabulary. A term counts where no
letter or digit touches it, so `bet` is found in `free-bet.com` and not in
`alphabet.org`. One strict term rejects a URL; soft terms reject it when
several different ones occur. Host rules decide first where one fits.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlife.llm.textops import lower_ascii

STRICT_TERMS = (
    "porn", "porno", "xxx", "xvideos", "hentai", "milf", "escort", "escorts", "camgirls", "nsfw",
    "casino", "casinos", "viagra", "cialis", "spam", "malware", "phishing", "warez", "keygen",
)
SOFT_TERMS = (
    "adult", "sex", "sexy", "nude", "hot", "dating", "singles", "cams", "x",
    "bet", "bets", "betting", "poker", "slots", "jackpot", "lottery", "win", "bonus",
    "cheap", "free", "pills", "pharmacy", "meds", "discount", "replica", "loan", "loans",
    "crack", "torrent", "farm", "clickbait",
)
SOFT_HITS = 2


def url_host(url: Column) -> Column:
    """What stands between the first `://` and the next `/`, `?`, `#` or the end, in lower case; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


@lru_cache(maxsize=8)
def automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for terms, kind in ((soft, "soft"), (strict, "strict")):
        for term in terms:
            found.add_word(term, (term, kind))
    found.make_automaton()
    return found


def term_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many different strict and soft terms stand alone in a lower-case URL."""
    hits = set()
    for end, (term, kind) in automaton(strict, soft).iter(url):
        start = end - len(term) + 1
        if not (start and url[start - 1].isalnum()) and not url[end + 1 : end + 2].isalnum():
            hits.add((kind, term))
    n_strict = sum(kind == "strict" for kind, _ in hits)
    return n_strict, len(hits) - n_strict


def filter_urls(
    pages: DataFrame,
    url: str = "url",
    rules: Iterable[tuple[str, str, str]] = (),
    strict: tuple[str, ...] = STRICT_TERMS,
    soft: tuple[str, ...] = SOFT_TERMS,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """Judge each page's URL; returns the pages' columns and `judged`, a struct of
    host, path, rule, verdict, n_strict and n_soft.

    `rules` are (host, path, verdict): a rule fits its host and all subdomains
    where the path starts with the rule's, and the longest fitting rule decides.
    Elsewhere the verdict is `block` for one strict term or `soft_hits` soft
    ones. A null URL has no terms and is allowed. Equal rows are judged alike;
    an existing column `judged` is replaced.
    """

    @F.pandas_udf("n_strict int, n_soft int")
    def hits(urls: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([term_hits(u, strict, soft) for u in urls], columns=["n_strict", "n_soft"])

    host, path = url_host(F.col(url)), url_path(F.col(url))
    rule = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, rule_verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        rule = F.when(fits, rule_host + rule_path).otherwise(rule)
        verdict = F.when(fits, rule_verdict).otherwise(verdict)
    found = pages.withColumn("judged", hits(lower_ascii(F.coalesce(F.col(url), F.lit("")))))
    n_strict, n_soft = F.col("judged.n_strict"), F.col("judged.n_soft")
    by_terms = F.when((n_strict > 0) | (n_soft >= soft_hits), "block").otherwise("allow")
    return found.withColumn(
        "judged",
        F.struct(
            host.alias("host"), path.alias("path"), rule.alias("rule"),
            F.coalesce(verdict, by_terms).alias("verdict"), n_strict.alias("n_strict"), n_soft.alias("n_soft"),
        ),
    )
