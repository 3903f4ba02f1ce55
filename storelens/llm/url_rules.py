"""Allow and block rules for web addresses, found in one walk down a trie.

A rule names a host and a path, such as ``example.org/en/``. It fits the host
and all its subdomains where the address's path starts with the rule's. The
trie follows host labels from the last to the first, then path segments. The
longest rule that fits decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The rule list is sent to every executor, so its size is checked.
MAX_RULES = 1_000_000
ALLOW, BLOCK = "allow", "block"


@dataclass
class _Node:
    """One host label or path segment; ``ends`` has rules whose path stops within the next segment."""

    hosts: dict[str, "_Node"] = field(default_factory=dict)
    paths: dict[str, "_Node"] = field(default_factory=dict)
    ends: dict[str, tuple[str, str]] = field(default_factory=dict)


def _longest_end(node: _Node, segment: str) -> tuple[str, str] | None:
    """The rule that stops furthest into ``segment``."""
    if not node.ends:
        return None
    return next((node.ends[segment[:n]] for n in range(len(segment), -1, -1) if segment[:n] in node.ends), None)


class UrlTrie:
    """Rules as ``(verdict, host, path)``; of equal rules, a block wins."""

    def __init__(self, rules: list[tuple[str, str, str]]) -> None:
        if len(rules) > MAX_RULES:
            raise ValueError(f"{len(rules)} rules; at most {MAX_RULES} can be sent to executors")
        self.root = _Node()
        for verdict, host, path in sorted(rules):
            node = self.root
            for label in reversed(host.split(".")):
                node = node.hosts.setdefault(label, _Node())
            *whole, last = path.split("/")
            for segment in whole:
                node = node.paths.setdefault(segment, _Node())
            node.ends[last] = (host + path, verdict)

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule for an address, with its verdict."""
        best, node, segments = None, self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.hosts.get(label)
            if node is None:
                break
            at = node
            for segment in segments:
                rule = _longest_end(at, segment)
                if rule and (best is None or len(rule[0]) > len(best[0])):
                    best = rule
                at = at.paths.get(segment)
                if at is None:
                    break
        return best


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], default: str = ALLOW) -> DataFrame:
    """``page_id, host, path, rule, verdict`` of every row of ``(page_id, url)``.

    The host is what stands between the first ``://`` and the next ``/``,
    ``?`` or ``#``, with A to Z lower-cased; the path goes on to ``?`` or
    ``#``. Both are empty for a null address or one without ``://``. Without a
    fitting rule, ``rule`` is null and ``default`` decides.
    """
    trie = pages.sparkSession.sparkContext.broadcast(UrlTrie(rules))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [trie.value.find(h, p) or (None, default)
                     for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("page_id", "host", "path")]
                + [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)],
                ["page_id", "host", "path", "rule", "verdict"])

    after = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    parts = pages.select("page_id", F.translate(host, upper, lower).alias("host"), path.alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string")
