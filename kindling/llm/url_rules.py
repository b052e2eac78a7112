"""Allow and block rules for URLs, looked up in a trie.

The trie's edges are host labels from the top-level domain down, then path
segments, so one walk along a URL meets every rule that fits it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindling.llm.common import column

MAX_RULES = 1_000_000


class UrlRule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    start = F.instr(url, "://")
    return F.when(start > 0, F.substr(url, start + 3)).otherwise("")


class Ends(dict):
    """Rules by what is left of their path after its last slash; a URL's next segment has to start with it."""

    def __init__(self):
        super().__init__()
        self.lengths: list[int] = []

    def add(self, end: str, rule: UrlRule) -> None:
        held = self.get(end)
        if held is None or (held.verdict, rule.verdict) == ("allow", "block"):
            self[end] = rule
        if len(end) not in self.lengths:
            self.lengths = sorted([*self.lengths, len(end)], reverse=True)

    def longest(self, segment: str) -> UrlRule | None:
        """The rule with the longest end that the segment starts with: one lookup for each length that occurs."""
        for length in self.lengths:
            if length <= len(segment) and (rule := self.get(segment[:length])):
                return rule
        return None


class RuleTrie:
    """Rules by reversed host labels, then by whole path segments."""

    def __init__(self, rules: Iterable[UrlRule]):
        self.hosts: dict = {}
        for rule in rules:
            node = self.hosts
            for label in reversed(rule.host.lower().split(".")) if rule.host else ():
                node = node.setdefault(label, {})
            *segments, end = rule.path.split("/")
            node = node.setdefault(None, {})
            for segment in segments:
                node = node.setdefault(segment, {})
            node.setdefault(None, Ends()).add(end, rule)

    def find(self, host: str, path: str) -> UrlRule | None:
        """The rule with the longest host, then the longest path, that fits."""
        found, node = self._in_paths(self.hosts, path), self.hosts
        for label in reversed(host.split(".")) if host else ():
            node = node.get(label)
            if node is None:
                break
            found = self._in_paths(node, path) or found
        return found

    @staticmethod
    def _in_paths(node: dict, path: str) -> UrlRule | None:
        found, node = None, node.get(None)
        for segment in path.split("/"):
            if node is None:
                break
            if None in node:
                found = node[None].longest(segment) or found
            node = node.get(segment)
        return found


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url_column: str = "url", default: str = "allow") -> DataFrame:
    """Add each URL's ``host``, ``path``, the ``rule`` that decides and the ``verdict``.

    Among the rules that fit, the one with the longest host decides, then the
    one with the longest path; of two equal rules, block wins.  Where none fits,
    the rule is null and the verdict is ``default``.  A null URL, or one without
    ``://``, has an empty host and path.  Added columns replace columns of the
    same names.  The trie is broadcast; at most ``MAX_RULES`` rules are taken.
    """
    rules = [UrlRule(*rule) for rule in rules]
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; a broadcast trie takes at most {MAX_RULES}")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judge(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in parts:
            found = [trie.value.find(host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({"rule": [rule and rule.host + rule.path for rule in found], "verdict": [rule.verdict if rule else default for rule in found]}, dtype=object)

    url = column(url_column)
    judged = pages.select(F.struct(*[column(name) for name in pages.columns]).alias("page"), url_host(url).alias("host"), url_path(url).alias("path")).withColumn("judged", judge("host", "path"))
    results = {"host": F.col("host"), "path": F.col("path"), "rule": F.col("judged.rule"), "verdict": F.col("judged.verdict")}
    kept = [name for name in pages.columns if name not in results]
    return judged.select(*(F.col("page").getField(name).alias(name) for name in kept), *(value.alias(name) for name, value in results.items()))
