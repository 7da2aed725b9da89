"""Diff two large, nearly identical tables using hash trees, without joining all their rows.

Rows are bucketed into leaves by key hash. A node's digest is the XOR of the 128-bit hashes of all rows in its subtree,
so it is independent of row order and partitioning and is partially aggregated before any shuffle. Only rows under
nodes with mismatched digests are then joined.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    broadcast,
    col,
    count,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from pricegap.operators.skew import first_per_key
from pricegap.session import checkpoint

MISSING = "missing"
SURPLUS = "surplus"
CHANGED = "changed"

_DIGEST_HALVES = ("high", "low")


@dataclass(frozen=True)
class ComparisonSpec:
    """Settings for comparing ``columns`` between rows matched on ``group`` and ``key``, which must both be non-null.

    Each group has a hash tree with ``depth`` levels below the root and a fan-out of ``2 ** level_bits``. At most
    ``broadcast_nodes`` nodes are broadcast. These three settings affect only performance.
    """

    group: str
    key: str
    columns: Sequence[str]
    depth: int = 4
    level_bits: int = 5
    broadcast_nodes: int = 100_000

    def tree(self, df: DataFrame, first_by: str | None = None) -> DataFrame:
        """Build the hash tree: a row count and digest per group, ``level`` and ``node``. The root is level 0.

        If ``first_by`` is set, rows are deduplicated by key, keeping the first when ordered by that column.
        """
        # JSON includes field names and omits nulls, so values from different columns cannot be confused.
        row_json = to_json(struct(self.key, *self.columns))
        hash_columns = (
            xxhash64(lit(half), row_json).alias(half) for half in _DIGEST_HALVES
        )
        hashed = self._firsts(
            df.select(self.group, self.key, *filter(None, [first_by]), *hash_columns),
            first_by,
        )
        digest = [bit_xor(half).alias(half) for half in _DIGEST_HALVES]
        leaves = hashed.groupBy(self.group, self._node(self.depth).alias("leaf")).agg(
            count("*").alias("n"), *digest
        )
        path = array(
            *(
                shiftright("leaf", self._bits_below(level))
                for level in range(self.depth + 1)
            )
        )
        nodes = leaves.select("*", posexplode(path).alias("level", "node"))
        return nodes.groupBy(self.group, "level", "node").agg(
            F.sum("n").alias("row_count"), *digest
        )

    def suspects(
        self, expected: DataFrame, actual: DataFrame, first_by: str | None = None
    ) -> list[DataFrame]:
        """Filter both tables to the rows under mismatched nodes.

        Uses the deepest level whose mismatched nodes fit within the broadcast limit. If even the roots exceed the
        limit, both tables are returned unfiltered.
        """
        trees = self.tree(expected, first_by).union(self.tree(actual))
        unmatched = trees.groupBy(trees.columns).count().filter("count = 1")
        mismatched_nodes = checkpoint(
            unmatched.select(self.group, "level", "node").distinct()
        )
        counts = dict(mismatched_nodes.groupBy("level").count().collect())
        levels = [
            level
            for level in range(self.depth + 1)
            if counts.get(level, 0) <= self.broadcast_nodes
        ]
        if not levels:
            return [expected, actual]
        nodes = mismatched_nodes.filter(col("level") == levels[-1]).select(
            self.group, col("node").alias("_node")
        )
        bucketed = (
            df.withColumn("_node", self._node(levels[-1])) for df in (expected, actual)
        )
        return [
            df.join(broadcast(nodes), [self.group, "_node"], "semi").drop("_node")
            for df in bucketed
        ]

    def differences(
        self, expected: DataFrame, actual: DataFrame, first_by: str | None = None
    ) -> DataFrame:
        """Return each group and key that is ``missing``, ``surplus`` or ``changed`` in ``actual``, labelled in ``kind``.

        ``changed_columns`` lists the columns that differ under null-safe equality. ``first_by`` is the ordering column
        used to deduplicate ``expected``; keys in ``actual`` must already be unique.
        """
        expected, actual = self.suspects(expected, actual, first_by)
        join_keys = [self.group, self.key]
        values = struct(*self.columns)
        expected_row = col("wanted")
        actual_row = col("found")
        pairs = self._firsts(expected, first_by).select(
            *join_keys, values.alias("wanted")
        )
        pairs = pairs.join(
            actual.select(*join_keys, values.alias("found")), join_keys, "full"
        )
        kind = (
            when(actual_row.isNull(), MISSING)
            .when(expected_row.isNull(), SURPLUS)
            .otherwise(CHANGED)
        )
        changed = (
            when(
                (kind == CHANGED) & ~expected_row[name].eqNullSafe(actual_row[name]),
                name,
            )
            for name in self.columns
        )
        return pairs.filter(~expected_row.eqNullSafe(actual_row)).select(
            *join_keys,
            kind.alias("kind"),
            array_compact(array(*changed)).alias("changed_columns"),
        )

    def _firsts(self, df: DataFrame, first_by: str | None) -> DataFrame:
        return first_per_key(df, [self.group, self.key], first_by) if first_by else df

    def _node(self, level: int) -> Column:
        return shiftright(
            pmod(xxhash64(self.key), lit(1 << self._bits_below(0))),
            self._bits_below(level),
        )

    def _bits_below(self, level: int) -> int:
        return self.level_bits * (self.depth - level)
