"""Allow or block URLs using the longest matching rule.

A rule consists of a host and a path prefix. It matches URLs on that host or any subdomain whose path
starts with the prefix. Rules are stored in a trie keyed by reversed host labels, then path segments.
The trie is broadcast, which avoids shuffling the pages and any skew from hot hosts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_count,
    regexp_extract,
    struct,
    translate,
)

from tallystar.llm.batches import add_package_to_worker_path

# Memory limit for the trie in each Python worker. Larger rule sets fall back to a join.
MAX_TRIE_BYTES = 256 << 20

_NODE_BYTES = 400
_VERDICTS = ("allow", "block")


class UrlRule(NamedTuple):
    """A rule ordered by precedence: longer rules rank higher, then longer hosts, then ``block`` over ``allow``."""

    length: int
    host_length: int
    verdict: str
    rule: str


class UrlTrie:
    """A trie whose lookup time depends on the URL's host labels and path segments, not the number of rules.

    Nodes are integer ids and all edges are stored in one flat dict, so a trie of any depth can be pickled.
    """

    def __init__(self, rules: Iterable[tuple[str, str, UrlRule]]) -> None:
        self._children: dict[tuple[int, str], int] = {}
        # Rules keyed by terminal node and stem (the text after the last slash), and the stem lengths at each node.
        self._rules: dict[tuple[int, str], UrlRule] = {}
        self._stem_lengths: dict[int, set[int]] = {}
        for host, path, rule in rules:
            *folders, stem = path.split("/")
            node = 0
            for edge in [f".{label}" for label in reversed(host.split("."))] + [
                f"/{folder}" for folder in folders
            ]:
                node = self._children.setdefault((node, edge), len(self._children) + 1)
            self._rules[node, stem] = max(rule, self._rules.get((node, stem), rule))
            self._stem_lengths.setdefault(node, set()).add(len(stem))

    def longest(self, host: str, path: str) -> UrlRule | None:
        """Return the highest-precedence matching rule, or ``None`` if no rule matches."""
        return max(
            filter(None, self._fitting(host.split("."), path.split("/"))), default=None
        )

    def _fitting(
        self, labels: list[str], segments: list[str]
    ) -> Iterator[UrlRule | None]:
        host_node = 0
        while labels and (
            host_node := self._children.get((host_node, f".{labels.pop()}"))
        ):
            node = host_node
            for segment in segments:
                for length in self._stem_lengths.get(node, ()):
                    yield self._rules.get((node, segment[:length]))
                if not (node := self._children.get((node, f"/{segment}"))):
                    break


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _rank_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule_name = concat(host, path)
    fields = zip(
        (F.length(rule_name), F.length(host), col("verdict"), rule_name),
        UrlRule._fields,
    )
    rule_struct = struct(*(value.alias(field) for value, field in fields))
    return rules.filter("host <> ''").select(
        host.alias("site"), path.alias("prefix"), rule_struct.alias("best")
    )


def _match_with_trie(located: DataFrame, rules: DataFrame) -> DataFrame:
    spark = located.sparkSession
    add_package_to_worker_path(spark)
    trie = UrlTrie(
        (host, prefix, UrlRule(*rule)) for host, prefix, rule in rules.collect()
    )
    broadcast_trie = spark.sparkContext.broadcast(trie)

    @arrow_udf("verdict string, rule string")
    def longest_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = map(
            broadcast_trie.value.longest, hosts.to_pylist(), paths.to_pylist()
        )
        pairs = [match and (match.verdict, match.rule) for match in matches]
        return pa.array(pairs, pa.struct({"verdict": pa.string(), "rule": pa.string()}))

    return located.withColumn("best", longest_rule("host", "path"))


def _match_with_join(located: DataFrame, rules: DataFrame) -> DataFrame:
    """Find the best rule for each distinct (host, path) by joining on host suffix and path prefix.

    Only the prefix lengths that have rules under the host or its parent domains are checked.
    """
    host_suffixes_sql = "explode(transform(sequence(1, size(split(host, '[.]'))), n -> substring_index(host, '.', -n))) AS site"
    best_matches = (
        located.select("host", "path")
        .distinct()
        .selectExpr("*", host_suffixes_sql)
        .join(rules.selectExpr("site", "length(prefix) AS length").distinct(), "site")
        .withColumn("prefix", left("path", "length"))
        .join(rules, ["site", "prefix"])
        .groupBy("host", "path")
        .agg(F.max(struct("best", "host", "path")).alias("winner"))
    )
    return located.join(best_matches.select("winner.*"), ["host", "path"], "left")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict`` of every page.

    ``rules`` has ``verdict`` (allow or block), ``host`` and ``path`` columns. Rules without a host are
    ignored, and a null path matches every path. If no rule matches, ``rule`` is null and ``default`` applies.

    A URL's host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. Its path runs from there to ``?`` or ``#``. Both are empty for a null URL or one
    without ``://``. Duplicate pages and pages with a null id are classified like any other.
    """
    ranked_df = _rank_rules(rules)
    n_nodes = regexp_count("best.rule", lit("[./]")) + 2
    invalid_expr = count_if(~coalesce(col("best.verdict").isin(*_VERDICTS), lit(False)))
    trie_bytes, n_invalid = ranked_df.agg(
        F.sum(n_nodes * _NODE_BYTES + 2 * octet_length("best.rule")), invalid_expr
    ).first()
    if n_invalid or default not in _VERDICTS:
        raise ValueError("every verdict must be allow or block")

    host, path = (
        regexp_extract(make_valid_utf8("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        coalesce(_ascii_lower(host), lit("")).alias("host"),
        coalesce(path, lit("")).alias("path"),
    )
    matched_df = (
        _match_with_trie if (trie_bytes or 0) <= max_trie_bytes else _match_with_join
    )(parsed_df, ranked_df)
    verdict = coalesce("best.verdict", lit(default))
    return matched_df.select(
        "page_id", "host", "path", "best.rule", verdict.alias("verdict")
    )
