"""Allow and block rules for URLs, found in a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most rules that one trie takes, about a gigabyte on each executor; split a longer list over several calls.
MAX_RULES = 2_000_000

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for URLs of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


@dataclass
class _Node:
    hosts: dict[str, _Node] = field(default_factory=dict)
    segments: dict[str, _Node] = field(default_factory=dict)
    #: Rules that end here: what the rest of the path must start with, longest first.
    ends: list[tuple[str, Rule]] = field(default_factory=list)


class RuleTrie:
    """Finds the longest rule for a host and path: the most host labels first, then the longest path.

    Of two equal rules with different verdicts, "block" wins.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.translate(_LOWER).split(".")) if rule.host else ():
                node = node.hosts.setdefault(label, _Node())
            *segments, rest = rule.path.split("/")
            for segment in segments:
                node = node.segments.setdefault(segment, _Node())
            node.ends.append((rest, rule))
            node.ends.sort(key=lambda end: (-len(end[0]), end[1].verdict != "block"))

    def find(self, host: str, path: str) -> Rule | None:
        node, nodes = self.root, [self.root]
        for label in reversed(host.split(".")):
            node = node.hosts.get(label)
            if node is None:
                break
            nodes.append(node)
        return next((rule for node in reversed(nodes) if (rule := _longest_path(node, path))), None)


def _longest_path(node: _Node, path: str) -> Rule | None:
    found = None
    while node is not None:
        found = next((rule for rest, rule in node.ends if path.startswith(rest)), found)
        segment, slash, path = path.partition("/")
        node = node.segments.get(segment) if slash else None
    return found


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for NULL or a text without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    The trie goes to each executor once. A rule fits its host and all subdomains
    if the URL's path starts with the rule's; the longest one decides. ``rule``
    is NULL and ``verdict`` is ``default`` where none fits, as for a NULL URL or
    a text without ``://``. Repeated rows stay; columns of the same names are
    replaced, all others stay as they are.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; one trie takes {MAX_RULES}")
    trie = urls.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [trie.value.find(host, path) for host, path in zip(hosts, paths, strict=True)]
            yield pd.DataFrame({
                "rule": pd.Series([str(rule) if rule else None for rule in found], dtype=object),
                "verdict": pd.Series([rule.verdict if rule else default for rule in found], dtype=object),
            })

    source = urls[url]
    others = [urls[c] for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict") or c == url]
    parts = urls.select(*others, url_host(source).alias("host"), url_path(source).alias("path"))
    judged = parts.withColumn("__found", look_up("host", "path"))
    return judged.select(*[c for c in judged.columns if c != "__found"], "__found.rule", "__found.verdict")
