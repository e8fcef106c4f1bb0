"""Judge web addresses by allow and block rules for hosts and paths.

Rules live in a trie: labels of the host from the last to the first (``com``, ``example``, ...), then
segments of the path.  One walk along an address finds every rule that fits it, and the longest one
decides, so that a page of a blocked site can be allowed and a part of an allowed site blocked.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendhouse.llm.batches import map_batches

#: Characters of all rules together that are sent to every task.
MAX_RULE_CHARS = 64 << 20
_PLACE = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_SEGMENT = re.compile(r"[^/]*/|[^/]+", re.DOTALL)
_UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
JUDGED = "page_id long, host string, path string, rule string, verdict string"


class Rule(NamedTuple):
    """``verdict`` ('allow' or 'block') for a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


class _Node:
    __slots__ = ("next", "paths", "starts", "rule")

    def __init__(self) -> None:
        self.next: dict[str, _Node] = {}
        self.paths: _Node | None = None  # of a host: its paths
        self.starts: dict[str, Rule] = {}  # of a path: rules that end inside the next segment
        self.rule: Rule | None = None


def place_of(url: str | None) -> tuple[str, str]:
    """Host (ASCII letters in lower case) and path of an address; both empty without ``://``."""
    match = _PLACE.search(url or "")
    return (match[1].translate(_UPPER), match[2]) if match else ("", "")


class UrlTrie:
    def __init__(self, rules: Iterable[Rule]):
        self.root = _Node()
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.next.setdefault(label, _Node())
            node.paths = node = node.paths or _Node()
            *whole, last = _SEGMENT.findall(rule.path) or [""]
            for segment in [*whole, last] if last.endswith("/") else whole:
                node = node.next.setdefault(segment, _Node())
            if last.endswith("/") or not last:
                node.rule = rule
            else:
                node.starts[last] = rule

    def longest(self, host: str, path: str) -> Rule | None:
        """The fitting rule with the longest host and, for that host, the longest path."""
        best, node, segments = None, self.root, _SEGMENT.findall(path)
        for label in reversed(host.split(".")):
            node = node.next.get(label)
            if node is None:
                break
            if node.paths:
                best = self._longest_path(node.paths, segments) or best
        return best

    @staticmethod
    def _longest_path(node: _Node, segments: list[str]) -> Rule | None:
        best = node.rule
        for segment in segments:
            fitting = [start for start in node.starts if segment.startswith(start)]
            if fitting:
                best = node.starts[max(fitting, key=len)]
            node = node.next.get(segment)
            if node is None:
                break
            best = node.rule or best
        return best


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` of each page; ``default`` where no rule fits.

    Reads ``page_id`` and ``url``; other columns are left out.  A null address, or one without
    ``://``, has an empty host and path.  Of two rules for the same place the later one counts.
    ``rules`` is a list in the driver's memory and is sent to every task; one of more than
    ``MAX_RULE_CHARS`` characters is refused, to be split by top-level domain instead.
    """
    rules = [Rule(*rule) for rule in rules]
    if sum(len(rule.host) + len(rule.path) for rule in rules) > MAX_RULE_CHARS:
        raise ValueError("too many rules for one trie; split them and the pages by top-level domain")
    shared = pages.sparkSession.sparkContext.broadcast(rules)
    built: list[UrlTrie] = []

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not built:
            built.append(UrlTrie(shared.value))
        places = [place_of(url) for url in batch.column(1).to_pylist()]
        found = [built[0].longest(*place) for place in places]
        columns = [[host for host, _ in places], [path for _, path in places],
                   [rule and rule.host + rule.path for rule in found],
                   [rule.verdict if rule else default for rule in found]]
        return pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                          names=["page_id", "host", "path", "rule", "verdict"])

    return map_batches(pages.select(F.col("page_id").cast("long"), "url"), run, JUDGED)
