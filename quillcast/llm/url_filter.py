"""Judges web addresses by host rules and by a weighted vocabulary."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache
from importlib import resources

import pandas as pd
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillcast.session import ship_package

#: Different soft terms that reject an address.
SOFT_HITS = 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@lru_cache(maxsize=1)
def vocabulary() -> dict[str, tuple[str, ...]]:
    """The ``strict`` and ``soft`` terms that come with the package."""
    lines = resources.files("quillcast.llm").joinpath("url_terms.txt").read_text("utf-8").splitlines()
    terms = [line.split() for line in lines if line and not line.startswith("#")]
    return {kind: tuple(t for k, t in terms if k == kind) for kind in ("strict", "soft")}


@lru_cache(maxsize=4)
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]) -> Automaton:
    found = Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    found.make_automaton()
    return found


def rejected(url: str | None, strict: tuple[str, ...], soft: tuple[str, ...], soft_hits: int) -> bool:
    """Whether the vocabulary rejects an address.

    A term counts only where no letter or digit touches it, but for an ``s`` that makes it a plural. So
    ``bet`` is found in ``free-bets`` and not in ``alphabet``, and ``bet`` and ``bets`` count once.
    """
    if not url or not (strict or soft):
        return False
    text, seen = url.lower(), set()
    for end, (term, is_strict) in _automaton(strict, soft).iter(text):
        start = end + 1 - len(term)
        after = end + 2 if text[end + 1 : end + 2] == "s" else end + 1
        if (start and text[start - 1].isalnum()) or text[after : after + 1].isalnum():
            continue
        if is_strict:
            return True
        seen.add(term)
    return len(seen) >= soft_hits


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of an address; both empty for null and for text without ``://``.

    The host keeps a port, if any, and its letters A-Z are lower-cased. The path ends before ``?`` or ``#``.
    """
    found = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, found, 1), _UPPER, _LOWER), F.regexp_extract(text, found, 2)


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule such as ``("example.net/en/", "allow")`` fits its host and all subdomains, where the
    path starts with the rule's.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        site, slash, start = rule.partition("/")
        ok = ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)
        fits.append(F.when(ok, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(
    pages: DataFrame,
    rules: Iterable[tuple[str, str]] = (),
    strict: Iterable[str] | None = None,
    soft: Iterable[str] | None = None,
    soft_hits: int = SOFT_HITS,
) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) by the ``url`` column.

    The longest fitting rule decides. Without one, the vocabulary does: one strict term or
    ``soft_hits`` different soft terms block the page. Addresses without terms, null ones included,
    are allowed. Columns of these names are replaced. Terms are in lower case; by default they are those
    of :func:`vocabulary`.
    """
    ship_package(pages.sparkSession)
    strict = vocabulary()["strict"] if strict is None else tuple(strict)
    soft = vocabulary()["soft"] if soft is None else tuple(soft)

    @F.pandas_udf("boolean")
    def by_terms(urls: pd.Series) -> pd.Series:
        return pd.Series([rejected(u, strict, soft, soft_hits) for u in urls], dtype="bool")

    host, path = url_parts(F.col("url"))
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.select(*kept, host.alias("host"), path.alias("path"), by_terms("url").alias("_bad"))
    found = parts.withColumn("_found", matching_rule(F.col("host"), F.col("path"), rules))
    by_method = F.when(F.col("_bad"), "block").otherwise("allow")
    return found.select(
        *kept, "host", "path", F.col("_found.rule").alias("rule"), F.coalesce("_found.verdict", by_method).alias("verdict")
    )
