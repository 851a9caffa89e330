"""URL filter: host and path rules first, then a weighted vocabulary of unwanted terms.

One Aho-Corasick automaton finds all terms in one pass over the URL. A hit counts only
between borders (no letter or digit next to it), so ``bets`` is not found in ``alphabets``.
Every distinct term adds its weight once: a strict term alone reaches the limit, soft
terms do so together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Terms that mark a site as unwanted on their own.
STRICT_TERMS = (
    "adult-x", "camgirls", "casino", "casinos", "cialis", "escorts", "hentai", "jackpot", "phishing", "porn",
    "porno", "pornstar", "sexcam", "slots", "spam", "viagra", "warez", "x-rated", "xxx",
)
# Terms that are common on unwanted sites but also stand in good URLs.
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "deals", "discount", "farm",
    "free", "keygen", "loan", "loans", "payday", "pharmacy", "pills", "poker", "popup", "replica", "sex",
    "torrent", "track", "tracker", "win", "winner",
)

VERDICT_TYPE = "struct<host:string,path:string,rule:string,verdict:string,terms:array<string>>"
_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
_UPPER_TO_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains and a start of the path."""

    verdict: str
    host: str
    path: str


class UrlFilter:
    def __init__(self, rules: Sequence[Rule], weights: Mapping[str, int], limit: int):
        self._weights, self._limit = dict(weights), limit
        self._rules: dict[str, list[Rule]] = {}
        for rule in rules:
            self._rules.setdefault(rule.host, []).append(rule)
        self._terms = ahocorasick.Automaton()
        for term in self._weights:
            self._terms.add_word(term, term)
        if self._weights:
            self._terms.make_automaton()

    def rule_for(self, host: str, path: str) -> Rule | None:
        """The longest rule (host and path together) that fits; ties go to the longer host."""
        labels = host.split(".")
        fits = [
            rule
            for i in range(len(labels))
            for rule in self._rules.get(".".join(labels[i:]), ())
            if path.startswith(rule.path)
        ]
        return max(fits, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)

    def terms_in(self, url: str) -> list[str]:
        """Distinct terms of the vocabulary that stand between borders in a URL."""
        if not self._weights:
            return []
        found = set()
        for end, term in self._terms.iter(url):
            start = end - len(term)
            if (start < 0 or not url[start].isalnum()) and not url[end + 1 : end + 2].isalnum():
                found.add(term)
        return sorted(found)

    def judge(self, url: str | None) -> tuple[str, str, str | None, str, list[str]]:
        parts = _PARTS.search(url or "")
        host, path = (parts[1].translate(_UPPER_TO_LOWER), parts[2]) if parts else ("", "")
        terms = self.terms_in((url or "").translate(_UPPER_TO_LOWER))
        if rule := self.rule_for(host, path):
            return host, path, rule.host + rule.path, rule.verdict, terms
        blocked = sum(self._weights[t] for t in terms) >= self._limit
        return host, path, None, "block" if blocked else "allow", terms


@lru_cache(maxsize=8)
def _filter(rules: tuple[Rule, ...], weights: tuple[tuple[str, int], ...], limit: int) -> UrlFilter:
    """One automaton for each vocabulary and Python worker."""
    return UrlFilter(rules, dict(weights), limit)


def url_verdict(
    url: Column | str,
    rules: Sequence[Rule] = (),
    strict: Sequence[str] = STRICT_TERMS,
    soft: Sequence[str] = SOFT_TERMS,
    soft_limit: int = 2,
) -> Column:
    """A struct of host, path, rule, verdict and the terms found, for a column of URLs.

    ``soft_limit`` distinct soft terms block a URL, as does one strict term; a fitting
    rule overrides both. Terms are in lower case; one that is on both lists is strict.
    A null URL, or one without ``://``, has an empty host and path and fits no rule; its
    text is still searched for terms.
    """
    weights = tuple(({t: 1 for t in soft} | {t: soft_limit for t in strict}).items())
    given = tuple(Rule(*r) for r in rules)

    @F.pandas_udf(VERDICT_TYPE)
    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        check = _filter(given, weights, soft_limit)
        for batch in urls:
            rows = [check.judge(u) for u in batch]
            yield pd.DataFrame(rows, columns=["host", "path", "rule", "verdict", "terms"])

    return judge(url)
