"""URL allowlist and blocklist filtering using hash prefix matching. Runs entirely in the JVM."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.frames import temp_column_name
from formbook.operators.joins import lookup, salted_lookup
from formbook.sources.small import SizedTable, collect_at_most, sized

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_MAX_RULE_SHAPES = 10_000
_MOST_JOINS_IN_PLACE = 12


def url_host(url: str | Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing A-Z. Empty if absent."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 1), F.lit("")))


def url_path(url: str | Column) -> Column:
    """Extract the path between the host and ``?`` or ``#``. Empty if absent."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, 2), F.lit(""))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's. Precedence goes to the longest rule, then the longer host, then block over allow.

    Every URL is expanded into host-suffix and path-prefix expressions. These are equi-joined to the rules on
    the first ``prefix_bytes`` of their SHA-256, and each match is verified against the full digest. The cost per
    URL therefore depends on the number of rule shapes (host label count, path length), not the number of rules.

    A small rule table with few shapes is broadcast, so pages are not shuffled. Otherwise the expressions are exploded
    into rows and joined, salting hot keys, and the best matches are joined back. Both strategies give the same results.

    A null or malformed URL has an empty host and path. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Rules without a host or verdict are ignored, and a null path matches every path.
    IDs are only used to distribute rows across partitions, so they may be null or duplicated.
    """
    if not 1 <= prefix_bytes <= 32:
        raise ValueError("prefix_bytes must be from 1 to 32")
    valid_rules_df = rules.where(
        (F.col("host") != "") & F.col("verdict").isNotNull()
    ).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    index = _RuleIndex.of(valid_rules_df, prefix_bytes)
    host = temp_column_name()
    path = temp_column_name()
    match_column = temp_column_name()
    parsed_df = pages.withColumns(
        {host: url_host(url_column), path: url_path(url_column)}
    )
    if index.buckets.is_small and len(index.shapes) <= _MOST_JOINS_IN_PLACE:
        matched_df = index.decide_in_place(parsed_df, host, path, match_column)
    else:
        matched_df = index.decide_by_shuffle(
            parsed_df, host, path, match_column, id_column
        )
    output_columns = {
        "host": F.col(host),
        "path": F.col(path),
        "rule": F.col(match_column)["rule"],
        "verdict": F.coalesce(F.col(match_column)["verdict"], F.lit(default)),
    }
    return matched_df.withColumns(output_columns).drop(host, path, match_column)


class _RuleIndex(NamedTuple):
    buckets: SizedTable
    """One row per hash ``prefix``, with a ``bucket`` map from each rule's full digest to its precedence."""
    shapes: list[list[int]]
    """The distinct (host label count, path length) pairs among the rules."""
    prefix_bytes: int

    @classmethod
    def of(cls, rules: DataFrame, prefix_bytes: int) -> _RuleIndex:
        shapes = rules.select(
            F.size(F.split("host", r"\.")), F.length("path")
        ).distinct()
        shapes = sorted(
            map(list, collect_at_most(shapes, _MAX_RULE_SHAPES, "shapes of rule"))
        )
        rule = F.concat("host", "path")
        is_block_rule = F.col("verdict") == BLOCK
        precedence = F.struct(
            F.length(rule),
            F.length("host"),
            is_block_rule,
            "verdict",
            rule.alias("rule"),
        )
        buckets_df = (
            rules.groupBy(_digest(rule).alias("digest"))
            .agg(F.max(precedence).alias("precedence"))
            .groupBy(F.substring("digest", 1, prefix_bytes).alias("prefix"))
            .agg(
                F.map_from_entries(
                    F.collect_list(F.struct("digest", "precedence"))
                ).alias("bucket")
            )
        )
        return cls(sized(buckets_df), shapes or [[1, 0]], prefix_bytes)

    def decide_in_place(
        self, pages: DataFrame, host: str, path: str, match_column: str
    ) -> DataFrame:
        """Add the best matching rule as ``match_column``, using one broadcast join per rule shape."""
        digest = temp_column_name()
        prefix = temp_column_name()
        bucket = temp_column_name()
        join_condition = F.substring(digest, 1, self.prefix_bytes) == F.col(prefix)
        pages = pages.withColumn(match_column, F.lit(None))
        for labels, path_length in self.shapes:
            pages = (
                pages.withColumn(
                    digest,
                    _expression_digest(host, path, F.lit(labels), F.lit(path_length)),
                )
                .join(self.buckets.rows.toDF(prefix, bucket), join_condition, "left")
                .withColumn(
                    match_column,
                    F.greatest(match_column, F.try_element_at(bucket, F.col(digest))),
                )
                .drop(digest, prefix, bucket)
            )
        return pages

    def decide_by_shuffle(
        self, pages: DataFrame, host: str, path: str, match_column: str, id_column: str
    ) -> DataFrame:
        """Add the best matching rule as ``match_column``, using a single join over all exploded URL expressions."""
        salt_column = temp_column_name()
        pages = pages.withColumn(salt_column, F.xxhash64(id_column))
        join_keys = [salt_column, host, path]
        shapes = F.from_json(F.lit(str(self.shapes)), "array<array<int>>")
        digests = F.transform(
            shapes, lambda shape: _expression_digest(host, path, shape[0], shape[1])
        )
        expressions_df = pages.select(
            *join_keys, F.explode(F.array_compact(digests)).alias("digest")
        )
        expressions_df = expressions_df.withColumn(
            "prefix", F.substring("digest", 1, self.prefix_bytes)
        )
        if self.buckets.is_small:
            candidates_df = lookup(expressions_df, self.buckets.rows, ["prefix"])
        else:
            candidates_df = salted_lookup(
                expressions_df, self.buckets.rows, ["prefix"], F.col(salt_column)
            )
        matches_df = candidates_df.withColumn(
            match_column, F.try_element_at("bucket", F.col("digest"))
        ).where(F.isnotnull(match_column))
        return lookup(
            pages,
            matches_df.groupBy(*join_keys).agg(F.max(match_column).alias(match_column)),
            join_keys,
        ).drop(salt_column)


def _expression_digest(
    host: str, path: str, labels: Column, path_length: Column
) -> Column:
    """Hash the last ``labels`` host labels and first ``path_length`` path characters. Null if the URL has too few."""

    def host_suffix(num_labels: Column) -> Column:
        return F.call_function("substring_index", F.col(host), F.lit("."), -num_labels)

    is_long_enough = (host_suffix(labels - 1) != F.col(host)) & (
        path_length <= F.length(path)
    )
    return F.when(
        is_long_enough,
        _digest(F.concat(host_suffix(labels), F.left(path, path_length))),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())
