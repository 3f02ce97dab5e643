"""Allow and block lists for URLs, looked up in a trie.

A rule names a host and the start of a path.  It fits the host itself and all its
subdomains.  The trie runs over the host's labels from the last to the first, then over
the path's segments, so the deepest rule on a URL's way is the longest match; it
decides, whether it allows or blocks.  A longer host goes before a longer path.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules in one trie, about 200 MB; more rules take several tries, one after the other.
TRIE_RULES = 400_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str = "/"


@dataclass
class _Node:
    next: dict[str, _Node] = field(default_factory=dict)
    paths: _Node | None = None
    #: Rules that end inside a segment, by the part of it they name, longest first.
    ends: list[tuple[str, Rule]] = field(default_factory=list)

    def step(self, key: str) -> _Node:
        return self.next.setdefault(key, _Node())


def _segments(path: str) -> tuple[list[str], str]:
    """The whole segments of a path, each with its slash, and what follows the last slash."""
    *whole, rest = path.split("/")
    return [s + "/" for s in whole], rest


class UrlTrie:
    """Finds the longest rule that fits a host and path; of equal rules the last one counts."""

    def __init__(self, rules: Sequence[Rule]):
        self._root = _Node()
        for rule in rules:
            node = self._root
            for label in reversed(rule.host.lower().split(".")):
                node = node.step(label)
            node.paths = at = node.paths or _Node()
            whole, rest = _segments(rule.path)
            for segment in whole:
                at = at.step(segment)
            at.ends = sorted([(r, x) for r, x in at.ends if r != rest] + [(rest, rule)], key=lambda e: -len(e[0]))

    @staticmethod
    def _on_path(node: _Node, path: str) -> Rule | None:
        found = None
        whole, rest = _segments(path)
        for segment in [*whole, rest]:
            found = next((rule for start, rule in node.ends if segment.startswith(start)), found)
            node = node.next.get(segment)
            if node is None:
                return found
        return found

    def match(self, host: str, path: str) -> Rule | None:
        node, lists = self._root, []
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            if node.paths:
                lists.append(node.paths)
        return next((rule for paths in reversed(lists) if (rule := self._on_path(paths, path))), None)


def _longer(new: Rule | None, old: Rule | None) -> Rule | None:
    """The longer of two rules on one URL's way; of equal ones the new one."""
    if new is None or old is None:
        return new or old
    length = lambda rule: (rule.host.count("."), len(rule.host), len(rule.path))
    return new if length(new) >= length(old) else old


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow", trie_rules: int = TRIE_RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower
    case, the path from there to ``?`` or ``#``.  Both are empty for a missing URL and one
    without ``://``.  Where no rule fits, rule is NULL and the verdict ``default``.  Beyond
    ``trie_rules`` rules, the pages pass several tries and keep the longest rule of all.
    """
    part = lambda k: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    found = pages.select(F.col("page_id").cast("long"), F.translate(part(1), capitals, small).alias("host"), part(2).alias("path"), *[F.lit(None).cast("string").alias(f"rule_{f}") for f in Rule._fields])
    for at in range(0, len(rules), trie_rules):
        found = found.mapInArrow(_matcher(pages, rules[at : at + trie_rules]), found.schema)
    verdict = F.coalesce("rule_verdict", F.lit(default))
    return found.select("page_id", "host", "path", F.concat("rule_host", "rule_path").alias("rule"), verdict.alias("verdict"))


def _matcher(pages: DataFrame, rules: Sequence[Rule]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the rule of each row by the longest of ``rules`` where that one is longer."""
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, hosts, paths, *before = (c.to_pylist() for c in batch.columns)
            fits = [_longer(trie.value.match(h, p), Rule(*old) if old[0] else None) for h, p, old in zip(hosts, paths, zip(*before))]
            columns = [pa.array([r and r[k] for r in fits], pa.string()) for k in range(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], batch.schema.names)

    return run
