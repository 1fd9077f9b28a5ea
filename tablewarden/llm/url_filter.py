"""URL allowlists and blocklists, implemented as a broadcast trie over reversed host labels and path segments.

Lookup cost depends on the number of labels and segments in the URL, not on the list size, and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.columns import unique_column_name, url_host, url_path
from tablewarden.llm.workers import make_arrow_udf, broadcast_blocks
from tablewarden.scratch import apply_stages

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

# Fields are ordered by precedence, so the best match compares greatest.
Match = tuple[int, int, str, str]
_MATCH_TYPE = "struct<length: int, host_length: int, verdict: string, rule: string>"
_MATCH_FIELDS = [
    ("length", pa.int32()),
    ("host_length", pa.int32()),
    ("verdict", pa.string()),
    ("rule", pa.string()),
]
_AFTER_SLASH = re.compile("(?<=/)")


class RuleTrie:
    """A trie of rules, keyed by host labels from right to left and then by path segments.

    A segment includes its trailing slash, which distinguishes it from a label. The text after a rule's last slash
    is its tail, which must be a prefix of the URL's next segment.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._children: dict[tuple[int, str], int] = {}
        self._matches: dict[tuple[int, str], Match] = {}
        self._longest_tail = 0
        for verdict, host, path in rules:
            if verdict not in VERDICTS:
                raise ValueError(
                    f"The rule for {host}{path} neither allows nor blocks: {verdict}"
                )
            *segments, tail = _AFTER_SLASH.split(path)
            node = 0
            for edge in (*_reversed_host_labels(host), *segments):
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            match = (len(host + path), len(host), verdict, host + path)
            self._matches[node, tail] = max(
                match, self._matches.get((node, tail), match)
            )
            self._longest_tail = max(self._longest_tail, len(tail))

    def longest_match(self, host: str, path: str) -> Match | None:
        segments = _AFTER_SLASH.split(path)
        candidate_keys = (
            (node, segment[:length])
            for host_node in self._walk(0, _reversed_host_labels(host))
            for node, segment in zip(
                self._walk(host_node, segments[:-1]), segments, strict=False
            )
            for length in range(min(len(segment), self._longest_tail) + 1)
        )
        return max(
            (self._matches[key] for key in candidate_keys if key in self._matches),
            default=None,
        )

    def _walk(self, node: int, edges: list[str]) -> Iterator[int]:
        """Yield `node` and each descendant along `edges`, stopping at the first missing edge."""
        yield node
        for edge in edges:
            if (node, edge) not in self._children:
                return
            node = self._children[node, edge]
            yield node


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Add each URL's `host` and `path`, its best matching `rule` and the resulting `verdict`.

    `rules` must follow `RULE_SCHEMA`. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule takes precedence; ties go to the longer host, then to block over allow. An empty
    host matches all hosts, a null path matches all paths, and rules with a null host or verdict are ignored.

    Unmatched URLs get a null rule and the `default` verdict. A null URL, or one without `://`, has an empty host
    and path. Rule lists larger than `block_bytes` are broadcast in blocks, with one pass over the data per block.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    rules = rules.dropna(subset=["verdict", "host"]).withColumn(
        "host", F.concat(F.lit("://"), "host")
    )
    rules = rules.select(
        "verdict",
        url_host("host").alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    match_col = unique_column_name(df, "_match")

    def apply_rule_block(block: list[Row], matched: DataFrame) -> DataFrame:
        return matched.withColumn(
            match_col,
            F.greatest(match_col, _longest_match(df.sparkSession, RuleTrie(block))),
        )

    blocks = broadcast_blocks(
        rules, F.octet_length(F.concat("host", "path")), block_bytes
    )
    parsed = df.withColumns(
        {
            "host": url_host(url_col),
            "path": url_path(url_col),
            match_col: F.lit(None).cast(_MATCH_TYPE),
        }
    )
    matched = apply_stages(
        parsed, (partial(apply_rule_block, block) for block in blocks)
    )
    result_cols = {
        "rule": F.col(match_col)["rule"],
        "verdict": F.coalesce(F.col(match_col)["verdict"], F.lit(default)),
    }
    return matched.withColumns(result_cols).drop(match_col)


def _longest_match(spark: SparkSession, trie: RuleTrie) -> Column:
    broadcast_trie = spark.sparkContext.broadcast(trie)

    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(
            broadcast_trie.value.longest_match, hosts.to_pylist(), paths.to_pylist()
        )
        return pa.array(list(matches), pa.struct(_MATCH_FIELDS))

    return make_arrow_udf(spark, match_urls, _MATCH_TYPE)("host", "path")


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []
