"""Approximate functional dependency discovery using partition refinement.

Each column partitions the rows into equivalence *classes* of equal values. Singleton classes cannot violate a dependency
and are stripped. Refining a determinant's classes by a dependent column gives the number of rows that must be removed
for the dependency to hold: all rows outside the largest *part* (subclass) of each class.

These metrics are additive, so each class is refined independently for all candidates involving its column. Rows read
together form a *block*, and classes contained in one block are refined locally. Rows are shuffled by class only for
cross-block classes. A class is *hot* if it is too large for one task. When all of a determinant's classes are hot, a
part is counted in the dependent's class instead, or by aggregation if that class is also hot.

The task count scales with the cell count, keeping the data per task roughly constant regardless of table size.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_overlap,
    ceil,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from pricegap.operators.skew import skew_join
from pricegap.session import (
    checkpoint,
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

# Column indices of a candidate dependency. ``one`` equals ``other`` for a single-column determinant.
_CANDIDATE_COLUMNS = ["one", "other", "dependent"]
# ``fellows`` counts duplicate determinant values: every row after the first in each class.
_METRIC_COLUMNS = ["fellows", "violating_groups", "violating_rows"]
# Codes of a determinant's hot classes, and the number of rows in their intersection that share a dependent value.
_HOT_PART_COLUMNS = ["one_code", "other_code", "size"]
_REFINEMENT_COLUMNS = _CANDIDATE_COLUMNS + _METRIC_COLUMNS + _HOT_PART_COLUMNS

_BLOCK_BITS = 14
_CODED_CELLS_PER_TASK = 1 << 20
# Lower, because each cell is shuffled together with the codes of its entire row.
_REFINED_CELLS_PER_TASK = 1 << 18


def find_approximate_dependencies(
    rows: DataFrame,
    group_column: str,
    columns: Sequence[str],
    percent: int = 5,
    task_rows: int = 1 << 17,
) -> DataFrame:
    """Find functional dependencies on one or two columns that hold after removing at most ``percent`` percent of rows.

    Each non-null value of ``group_column`` is analysed separately. Values are compared exactly, null counts as a value,
    and duplicate rows are all counted. A two-column determinant is omitted if either column suffices on its own.
    ``group_count`` is the number of distinct determinant values, and ``violating_groups`` the number that map to multiple
    dependent values. Classes with more than ``task_rows`` rows are treated as hot; this does not affect the result.
    """
    columns, (left, right, dependent) = sorted(columns), map(col, _CANDIDATE_COLUMNS)
    block_rows = min(1 << _BLOCK_BITS, task_rows)
    encoded, values = _dictionary_encode_rows(
        rows.filter(isnotnull(group_column)), group_column, columns, block_rows
    )
    sizes = materialize(encoded.groupBy("part").agg(count("*").alias("row_count")))
    cell_count = (sizes.agg(F.sum("row_count")).first()[0] or 0) * len(columns)

    def get_task_count(cells_per_task: int) -> int:
        return max(get_shuffle_partitions(rows), cell_count // cells_per_task + 1)

    spanning = _find_cross_block_classes(
        values, sizes, task_rows, get_task_count(_CODED_CELLS_PER_TASK)
    )
    coded_rows, local_refinements = _assign_class_codes(
        encoded, spanning, get_task_count(_CODED_CELLS_PER_TASK)
    )
    refined = materialize(
        _refine_by_group(
            coded_rows, get_task_count(_REFINED_CELLS_PER_TASK)
        ).unionByName(local_refinements)
    )
    hot_parts = _count_hot_parts(coded_rows).unionByName(
        refined.filter("size > 0").drop(*_METRIC_COLUMNS)
    )
    subtotals = (
        refined.filter("size = 0")
        .drop(*_HOT_PART_COLUMNS)
        .unionByName(_refine_hot_classes(hot_parts, len(columns)))
    )
    totals = subtotals.groupBy("part", *_CANDIDATE_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )

    candidates = sizes
    for name in _CANDIDATE_COLUMNS:
        candidates = candidates.withColumn(
            name, explode(sequence(lit(0), lit(len(columns) - 1)))
        )
    candidates = candidates.filter(
        (left <= right) & (dependent != left) & (dependent != right)
    )
    dependencies = candidates.join(
        totals, ["part", *_CANDIDATE_COLUMNS], "left"
    ).fillna(0)
    dependencies = dependencies.filter(
        100 * col("violating_rows") <= percent * col("row_count")
    )
    unary_determinants = expr(
        "collect_set(IF(one = other, one, NULL)) OVER (PARTITION BY part, dependent)"
    )
    names = lit(columns)
    determinant = array_distinct(array(left, right))
    flagged = dependencies.withColumn(
        "is_minimal", (left == right) | ~arrays_overlap(determinant, unary_determinants)
    )
    return flagged.filter("is_minimal").select(
        col("part").alias(group_column),
        array_join(transform(determinant, lambda place: names[place]), ",").alias(
            "determinant"
        ),
        names[dependent].alias("dependent"),
        "row_count",
        (col("row_count") - col("fellows")).alias("group_count"),
        *_METRIC_COLUMNS[1:],
    )


def _dictionary_encode_rows(
    rows: DataFrame, group_column: str, columns: Sequence[str], block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into blocks without a shuffle, and return the encoded rows and the per-block dictionaries.

    ``block`` is the positive ID of the block's first row. A value is encoded as ``first``, the offset of its first
    occurrence within the same block and ``part``. Encoded rows hold these offsets in ``firsts``, and dictionary entries
    hold their row count in ``size``.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                yield from _dictionary_encode_block(
                    batch.slice(start, block_rows)
                ).to_batches()

    string_columns = (
        col(name).cast("string").alias(str(col_idx))
        for col_idx, name in enumerate(columns)
    )
    projected = rows.select(
        col(group_column).alias("part"),
        (monotonically_increasing_id() + 1).alias("row"),
        *string_columns,
    )
    schema = f"part {dict(projected.dtypes)['part']}, firsts array<int>, place int, first int, value string, size bigint"
    # Checkpoint so that task retries cannot assign different row IDs.
    combined = checkpoint(
        projected.mapInArrow(encode_batches, f"{schema}, block bigint")
    )
    is_row = isnotnull("firsts")
    return combined.filter(is_row).select("part", "block", "firsts"), combined.filter(
        ~is_row
    ).drop("firsts")


def _find_cross_block_classes(
    values: DataFrame, sizes: DataFrame, task_rows: int, tasks: int
) -> DataFrame:
    """Assign a class ``code`` and a refinement ``group`` to the ``values`` that occur in multiple blocks.

    Each column's classes are hash-partitioned into groups of about ``task_rows`` rows. Hot classes get a null group.
    """
    class_window = Window.partitionBy("part", "place", "value")
    classes = (
        values.repartition(tasks, "part", "place", "value")
        .withColumns(
            {
                "total": F.sum("size").over(class_window),
                "code": F.min(expr("block + first")).over(class_window),
            }
        )
        .filter("total > size")
        .select(
            "part",
            "block",
            "place",
            "first",
            expr(f"IF(total > {task_rows}, -code, code) AS code"),
        )
    )
    group = when(
        col("code") > 0, pmod(xxhash64("code"), ceil(col("row_count") / task_rows))
    )
    return (
        skew_join(classes, sizes, "part")
        .withColumn("group", group.cast("int"))
        .drop("row_count")
    )


def _assign_class_codes(
    encoded: DataFrame, spanning: DataFrame, tasks: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``part``, ``codes`` and ``groups``, along with the refinements of block-local classes.

    ``codes`` holds the row's class code for each column, and ``groups`` that class's refinement group, if any. A class
    code is the ID of the class's first row, negated for hot classes. Singleton classes have code 0.
    """
    row_keys = ["part", "block"]
    class_keys = ["class_part", "class_block"]
    spanning = spanning.withColumnsRenamed(dict(zip(row_keys, class_keys))).repartition(
        tasks, *class_keys
    )
    blocks = (
        encoded.repartition(tasks, *row_keys)
        .groupBy(*row_keys)
        .cogroup(spanning.groupBy(*class_keys))
    )
    schema = f"{_refinement_schema(encoded)}, codes array<bigint>, groups array<int>"
    # Checkpoint to preserve the partitioning; a file scan would pack many small files into one task.
    combined = checkpoint(blocks.applyInArrow(_code, schema))
    is_row = isnotnull("codes")
    return combined.filter(is_row).select("part", "codes", "groups"), combined.filter(
        ~is_row
    ).drop("codes", "groups")


def _refine_by_group(coded_rows: DataFrame, tasks: int) -> DataFrame:
    """Shuffle each row to the groups of its classes, then refine each group."""
    exploded = coded_rows.select(
        "part", posexplode("groups").alias("place", "group"), "codes"
    ).filter(isnotnull("group"))
    # Refinement is expensive relative to the size of these narrow rows, so the partitions must not be coalesced.
    exploded = exploded.repartition(tasks, "part", "place", "group")
    return exploded.groupBy("group", "place", "part").applyInArrow(
        _refine_group, _refinement_schema(coded_rows)
    )


def _refinement_schema(rows: DataFrame) -> str:
    """Build the refinement schema. A row holds candidate metrics or, if ``size`` > 0, a largest part of hot classes."""
    return ", ".join(
        [
            *(f"{name} bigint" for name in _REFINEMENT_COLUMNS),
            f"part {dict(rows.dtypes)['part']}",
        ]
    )


def _count_hot_parts(coded_rows: DataFrame) -> DataFrame:
    """Compute the ``size`` of each part whose determinant and dependent classes are all hot, using map-side aggregation.

    Each triple of classes is counted once, then unpivoted so that each member appears as the dependent. A triple may
    repeat a class, so the output also includes the determinant's entire class.
    """
    hot_classes = expr(
        "filter(transform(codes, (code, place) -> struct(place, code)), cell -> cell.code < 0)"
    )
    unpivot_expr = expr(
        "stack(3, a, b, c, a_code, b_code, a, c, b, a_code, c_code, b, c, a, b_code, c_code)"
    )
    return (
        coded_rows.select("part", hot_classes.alias("hot"))
        .select("*", inline("hot").alias("a", "a_code"))
        .select("*", inline("hot").alias("b", "b_code"))
        .filter("a <= b")
        .select("*", inline("hot").alias("c", "c_code"))
        .filter("b <= c")
        .groupBy("part", "a", "b", "c", "a_code", "b_code", "c_code")
        .agg(count("*").alias("size"))
        .select(
            "part",
            unpivot_expr.alias(*_CANDIDATE_COLUMNS, "one_code", "other_code"),
            "size",
        )
    )


def _refine_hot_classes(parts: DataFrame, width: int) -> DataFrame:
    """Compute metrics for determinants whose classes are all hot. Dependents absent from ``parts`` default to size 1."""
    max_sizes = (
        F.max(when(col("dependent") == col_idx, col("size")).otherwise(1))
        for col_idx in range(width)
    )
    return (
        parts.groupBy("part", "one", "other", "one_code", "other_code")
        .agg(F.max("size").alias("size"), array(*max_sizes).alias("sizes"))
        .select("*", posexplode("sizes").alias("dependent", "largest"))
        .filter("dependent NOT IN (one, other)")
        .withColumns(
            {"fellows": expr("size - 1"), "violating_rows": expr("size - largest")}
        )
        .withColumn("violating_groups", least("violating_rows", lit(1)))
        .select("part", *_CANDIDATE_COLUMNS, *_METRIC_COLUMNS)
    )


def _dictionary_encode_block(block: pa.RecordBatch) -> pa.Table:
    """Return one block's encoded rows followed by its dictionary entries. See :func:`_dictionary_encode_rows`."""

    def encode_column(column: pa.Array) -> np.ndarray:
        return (
            column.dictionary_encode(null_encoding="encode")
            .indices.to_numpy()
            .astype(np.int64)
        )

    part_offsets = encode_column(block["part"]) * len(block)
    encoded_columns = []
    dictionaries = []
    for col_idx, column in enumerate(block.drop_columns(["part", "row"]).columns):
        _, first_rows, class_ids, sizes = np.unique(
            part_offsets + encode_column(column),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        first_rows = first_rows.astype(np.int32)
        encoded_columns.append(first_rows[class_ids])
        key_columns = {
            "part": block["part"].take(first_rows),
            "place": np.full_like(first_rows, col_idx),
            "first": first_rows,
        }
        dictionaries.append(
            pa.table({**key_columns, "value": column.take(first_rows), "size": sizes})
        )
    rows = pa.table(
        {"part": block["part"], "firsts": _as_lists(np.array(encoded_columns))}
    )
    combined = pa.concat_tables([rows, *dictionaries], promote_options="default")
    return combined.append_column("block", pa.repeat(block["row"][0], len(combined)))


def _code(rows: pa.Table, spanning: pa.Table) -> pa.Table:
    """Return one block's rows with their class codes, plus the refinements of classes not in ``spanning``."""
    first_rows = _as_columns(rows["firsts"])
    # These lookup arrays are indexed by column and first-row offset. A class is block-local unless listed in spanning.
    sizes = np.array(
        [np.bincount(column, minlength=first_rows.max() + 1) for column in first_rows]
    )
    codes = np.where(sizes > 1, rows["block"][0].as_py() + np.arange(sizes.shape[1]), 0)
    groups = np.full(sizes.shape, -1, np.int32)
    spanning_idx = spanning["place"].to_numpy(), spanning["first"].to_numpy()
    codes[spanning_idx], groups[spanning_idx] = (
        spanning["code"].to_numpy(),
        spanning["group"].fill_null(-1).to_numpy(),
    )
    codes, groups = (
        np.take_along_axis(lookup, first_rows, axis=1) for lookup in (codes, groups)
    )

    coded_rows = rows.select(["part"]).append_column("codes", _as_lists(codes))
    results = [
        coded_rows.append_column("groups", _as_lists(groups, missing=groups < 0))
    ]
    for col_idx, is_local in enumerate((codes > 0) & (groups < 0)):
        if is_local.any():
            results.append(
                _refine_group(
                    coded_rows.filter(is_local).append_column(
                        "place", pa.repeat(col_idx, is_local.sum())
                    )
                )
            )
    empty_refinements = pa.schema(
        dict.fromkeys(_REFINEMENT_COLUMNS, pa.int64())
    ).empty_table()
    return pa.concat_tables([empty_refinements, *results], promote_options="default")


def _as_columns(lists: pa.ChunkedArray) -> np.ndarray:
    """Transpose equal-length lists, one per row, into an array of shape (columns, rows)."""
    return np.ascontiguousarray(
        lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1).T
    )


def _as_lists(columns: np.ndarray, missing: np.ndarray | None = None) -> pa.ListArray:
    """Invert :func:`_as_columns`, using ``missing`` as the null mask."""
    flat_values = pa.array(
        columns.T.ravel(), mask=None if missing is None else missing.T.ravel()
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(flat_values) + 1, len(columns)), flat_values
    )


def _refine_group(rows: pa.Table) -> pa.Table:
    codes = _as_columns(rows["codes"])
    col_idx = rows["place"][0].as_py()
    singleton_ids = len(rows) + np.arange(len(rows))
    local_ids = [
        np.where(column, np.unique(column, return_inverse=True)[1], singleton_ids)
        for column in codes
    ]
    results = [
        *_compute_refinements(codes, local_ids, col_idx),
        *_largest_hot_parts(codes, local_ids, col_idx),
    ]
    refinements = pa.table(
        dict(
            zip(
                _REFINEMENT_COLUMNS,
                np.array(results, np.int64).reshape(-1, len(_REFINEMENT_COLUMNS)).T,
            )
        )
    )
    return refinements.append_column("part", pa.repeat(rows["part"][0], len(results)))


def _compute_refinements(
    codes: np.ndarray, local_ids: list[np.ndarray], place: int
) -> Iterator[tuple]:
    """Yield candidates and their metrics, computed over complete classes of the column at index ``place``.

    A column pair is processed under its first column, except for rows where that column's class is hot.
    """
    radix = 2 * codes.shape[1]
    for other_idx, other_codes in enumerate(codes):
        row_indices = np.flatnonzero(
            other_codes < 0 if other_idx < place else other_codes
        )
        pair_keys = (
            local_ids[place][row_indices] * radix + local_ids[other_idx][row_indices]
        )
        _, class_ids, sizes = np.unique(
            pair_keys, return_inverse=True, return_counts=True
        )
        non_singleton = sizes[class_ids] > 1
        row_indices = row_indices[non_singleton]
        class_ids = class_ids[non_singleton]
        sizes = sizes[sizes > 1]
        for dependent in (
            set(range(len(codes))) - {place, other_idx} if len(sizes) else ()
        ):
            violations = sizes - _max_dependent_counts(
                class_ids, local_ids[dependent][row_indices], radix
            )
            metrics = (sizes - 1).sum(), np.count_nonzero(violations), violations.sum()
            yield *sorted((place, other_idx)), dependent, *metrics, 0, 0, 0


def _largest_hot_parts(
    codes: np.ndarray, local_ids: list[np.ndarray], place: int
) -> Iterator[tuple]:
    """For determinants whose classes are all hot, yield the largest non-singleton part for dependent column ``place``."""
    is_hot = codes < 0
    radix = 2 * codes.shape[1]
    for left, right in combinations_with_replacement(
        np.flatnonzero(is_hot.any(axis=1)), 2
    ):
        row_indices = np.flatnonzero(is_hot[left] & is_hot[right])
        pair_keys = local_ids[left][row_indices] * radix + local_ids[right][row_indices]
        _, first_rows, class_ids = np.unique(
            pair_keys, return_index=True, return_inverse=True
        )
        sizes = _max_dependent_counts(class_ids, local_ids[place][row_indices], radix)
        for row, size in zip(row_indices[first_rows[sizes > 1]], sizes[sizes > 1]):
            yield left, right, place, 0, 0, 0, codes[left, row], codes[right, row], size


def _max_dependent_counts(
    class_ids: np.ndarray, dependent_ids: np.ndarray, radix: int
) -> np.ndarray:
    """Count the most frequent dependent value per class, in class ID order. Dependent IDs must be below ``radix``."""
    part_keys, sizes = np.unique(class_ids * radix + dependent_ids, return_counts=True)
    return np.maximum.reduceat(
        sizes, np.flatnonzero(np.diff(part_keys // radix, prepend=-1))
    )
