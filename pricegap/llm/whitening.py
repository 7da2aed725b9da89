"""Whiten embeddings with MLlib block matrices so that their covariance becomes the identity.

The vectors are indexed, centered and grouped into row blocks. Multiplying the transposed matrix by the matrix gives
the scatter matrix, whose eigenvectors are computed locally, and a second multiplication projects the rows.

MLlib partitions a matrix product with a square grid over the *result*. The scatter matrix of a tall-and-skinny matrix
is a single block, so all rows would be shuffled to one task. To avoid this, the row blocks are spread over several
block columns: with block ``i`` in column ``a(i)`` of one operand and column ``b(i)`` of the other, block ``(a, b)`` of
the product is the partial scatter matrix of the blocks assigned to that pair. Each task then processes a bounded
number of rows, and no block is replicated in the shuffle.
"""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from pricegap.functions.records import make_struct
from pricegap.llm.frames import (
    temp_column_name,
    releasing_shuffles,
    materialize_and_cleanup,
)
from pricegap.session import new_scratch_dir

# ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition ID in the upper bits.
_COUNTER_BITS = 33


@dataclass(frozen=True)
class BlockConfig:
    """Tuning options: bytes per block, blocks per task and blocks per matrix. They do not affect the results.

    MLlib collects an operand's block coordinates on the driver, so larger tables are split into row *panels*.
    """

    block_bytes: int = 1 << 20
    task_blocks: int = 32
    panel_blocks: int = 1 << 18


@dataclass(frozen=True)
class Whitening:
    """A whitening model fitted on ``count`` vectors: their mean and the eigenpairs of their covariance.

    ``variances`` is in descending order. The columns of ``axes`` are the corresponding unit eigenvectors, each
    oriented so that its largest-magnitude entry is positive.
    """

    count: int
    mean: np.ndarray
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def of(cls, count: int, mean: np.ndarray, covariance: np.ndarray) -> "Whitening":
        if not count:
            return cls(0, mean, np.zeros(0), covariance)
        variances, axes = (np.flip(array, -1) for array in np.linalg.eigh(covariance))
        signs = np.sign(axes[np.abs(axes).argmax(0), np.arange(len(mean))])
        # Eigenvalues below the tolerance are rounding error from the largest eigenvalue or from the mean.
        precision = len(mean) * np.finfo(float).eps
        tolerance = 8 * precision * variances[0] + (precision * np.abs(mean).max()) ** 2
        return cls(
            count, mean, np.where(variances > tolerance, variances, 0.0), axes * signs
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Whitening":
        """Load a model written by :meth:`save`. The round trip is lossless."""
        table = spark.read.parquet(folder).toArrow().sort_by("number")
        length = len(table)
        axes = np.array(table["axis"].to_pylist(), float).reshape(length, length).T
        count = table["count"][0].as_py() if length else 0
        return cls(count, table["mean"].to_numpy(), table["variance"].to_numpy(), axes)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder so that later jobs can project their vectors into the same space.

        Row ``number`` holds that dimension's ``mean`` and that component's ``variance`` and ``axis``.
        """
        length = len(self.mean)
        stats = {
            "count": np.full(length, self.count),
            "mean": self.mean,
            "variance": self.variances,
        }
        axes = pa.array(list(self.axes.T), pa.list_(pa.float64()))
        spark.createDataFrame(
            pa.table({"number": np.arange(length), **stats, "axis": axes})
        ).write.parquet(folder)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is zero."""
        return self.variances / (self.variances.sum() or 1)

    def matrix(self, components: int | None = None) -> np.ndarray:
        """Return the projection matrix for centered rows. Zero-variance components cannot be scaled and map to 0."""
        stddevs = np.sqrt(self.variances[:components])
        return self.axes[:, :components] / np.where(stddevs > 0, stddevs, np.inf)

    def apply(
        self,
        rows: DataFrame,
        column: str = "embedding",
        components: int | None = None,
        config: BlockConfig = BlockConfig(),
    ) -> DataFrame:
        """Add a ``whitened`` column to new rows, such as queries, in the same way as :func:`whiten`."""
        return _CenteredRowBlocks(
            rows, column, len(self.mean), config, self.mean
        ).times(self.matrix(components))


def whiten(
    rows: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    config: BlockConfig = BlockConfig(),
) -> tuple[DataFrame, Whitening]:
    """Fit a whitening model on the vectors in ``column``. Return the rows with ``whitened`` added, and the model.

    ``whitened`` holds a vector's leading ``components`` (all by default), each with mean 0 and variance 1 over the
    table. The fit uses the population covariance, and vectors are centered before any multiplication.

    A vector is excluded from the fit and yields null if it is null or empty, has a null or non-finite entry, or does
    not have the most common length (ties go to the longer). Duplicate rows are all counted. Components with equal
    variance form an arbitrary orthonormal basis of their eigenspace, and zero-variance components are 0. Only
    ``length ** 2`` values are collected to the driver.
    """
    length_counts = (
        rows.filter(_is_finite(column)).groupBy(size(column).alias("length")).count()
    )
    most_common = length_counts.orderBy(desc("count"), desc("length")).first()
    row_blocks = _CenteredRowBlocks(
        rows, column, most_common["length"] if most_common else 0, config
    )
    model = Whitening.of(
        row_blocks.count,
        row_blocks.mean,
        row_blocks.scatter() / max(row_blocks.count, 1),
    )
    return row_blocks.times(model.matrix(components)), model


def identity_error(rows: DataFrame) -> float:
    """Return the max absolute difference between the ``whitened`` covariance and the identity; 0 without vectors."""
    errors = (
        rows.select("whitened", posexplode("whitened").alias("i", "x"))
        .select(
            "i", "x", posexplode(F.slice("whitened", 1, col("i") + 1)).alias("j", "y")
        )
        .groupBy("i", "j")
        .agg(expr("abs(covar_pop(x, y) - int(i = j)) AS error"))
    )
    return errors.agg(F.max("error")).first()[0] or 0.0


class _CenteredRowBlocks:
    """Materialized row blocks of the vectors of one ``length``, centered on ``mean`` or on their own mean."""

    def __init__(
        self,
        rows: DataFrame,
        column: str,
        length: int,
        config: BlockConfig,
        mean: np.ndarray | None = None,
    ):
        self._spark = rows.sparkSession
        self._length = length
        self._blocking = config
        self._index = temp_column_name()
        self._height = max(config.block_bytes // (8 * max(length, 1)), 1)
        is_valid = (_is_finite(column) & (size(column) == length)).eqNullSafe(True)
        self._rows = _with_row_index(rows.filter(is_valid), self._index)
        self._left_out = rows.filter(~is_valid)
        self.count = self._rows.count()
        self.mean = np.zeros(length) if mean is None else mean
        self._block_count = math.ceil(self.count / self._height)
        if self.count:
            vector = col(column).cast("array<double>")
            if mean is None:
                self.mean = (
                    self._rows.agg(Summarizer.mean(array_to_vector(vector)))
                    .first()[0]
                    .toArray()
                )
            self._blocks = self._stack(
                zip_with(vector, lit(self.mean), lambda value, center: value - center)
            )

    def scatter(self) -> np.ndarray:
        """Compute the scatter matrix ``X.T @ X`` of the centered vectors."""
        total = np.zeros(self._length**2)
        for _, blocks, num_row_blocks, num_col_blocks in self._panels():
            right = self._in_lanes(
                blocks, num_row_blocks, num_col_blocks, col("row") % num_col_blocks
            )
            left = self._in_lanes(
                blocks,
                num_row_blocks,
                num_col_blocks,
                floor(col("row") / num_col_blocks) % num_col_blocks,
            )
            partial_sums = _blocks_to_dataframe(
                left.transpose().multiply(right)
            ).select("values")
            total += partial_sums.rdd.map(lambda row: np.array(row[0])).treeReduce(
                add, depth=3
            )
        return total.reshape(self._length, self._length)

    def times(self, projection: np.ndarray) -> DataFrame:
        """Return all input rows, with the centered vector multiplied by ``projection`` as ``whitened``."""
        invalid_rows = self._left_out.withColumn(
            "whitened", lit(None).cast("array<double>")
        )
        if not self.count:
            return invalid_rows
        projected_col = temp_column_name()
        panels = (
            self._project(projection, *panel).toDF(self._index, projected_col)
            for panel in self._panels()
        )
        joined = self._rows.join(reduce(DataFrame.union, panels), self._index)
        return (
            joined.withColumn("whitened", col(projected_col))
            .drop(self._index, projected_col)
            .union(invalid_rows)
        )

    def _stack(self, centered: Column) -> DataFrame:
        block = col("block")
        panel_size = self._blocking.panel_blocks
        rows = self._rows.select(
            col(self._index).alias("index"), centered.alias("centred")
        )
        values = flatten(
            sort_array(collect_list(struct("index", "centred")))["centred"]
        )
        matrix = _dense_matrix_struct(F.count("*"), self._length, values)
        blocks = rows.groupBy(expr(f"index div {self._height}").alias("block")).agg(
            matrix
        )
        return _as_matrices(
            blocks.select(
                floor(block / panel_size).alias("panel"),
                (block % panel_size).alias("row"),
                "matrix",
            )
        )

    def _panels(self) -> list[tuple[int, DataFrame, int, int]]:
        """Return ``(first_block, blocks, num_row_blocks, num_col_blocks)`` for each panel."""
        panel_size = self._blocking.panel_blocks
        parallelism = self._spark.sparkContext.defaultParallelism
        panels = []
        for panel_id, first_block in enumerate(range(0, self._block_count, panel_size)):
            num_row_blocks = min(panel_size, self._block_count - first_block)
            num_col_blocks = math.ceil(
                math.sqrt(
                    max(
                        num_row_blocks / self._blocking.task_blocks,
                        min(num_row_blocks, parallelism),
                    )
                )
            )
            panels.append(
                (
                    first_block,
                    self._blocks.filter(col("panel") == panel_id),
                    num_row_blocks,
                    num_col_blocks,
                )
            )
        return panels

    def _in_lanes(
        self,
        blocks: DataFrame,
        num_row_blocks: int,
        num_col_blocks: int,
        col_index: Column,
    ) -> BlockMatrix:
        return _to_block_matrix(
            blocks,
            col_index,
            (self._height, self._length),
            num_row_blocks,
            num_col_blocks,
        )

    def _project(
        self,
        projection: np.ndarray,
        first_block: int,
        blocks: DataFrame,
        num_row_blocks: int,
        num_col_blocks: int,
    ) -> DataFrame:
        """Return a panel's row indices and projected vectors, using a block diagonal of ``projection`` copies."""
        row, width = col("row"), projection.shape[1]
        values = self._spark.createDataFrame(
            [(projection.ravel().tolist(),)], "values array<double>"
        )
        copies = lit(0).alias("panel"), explode(
            sequence(lit(0), lit(num_col_blocks - 1))
        ).alias("row")
        copies = _as_matrices(
            values.select(
                *copies, _dense_matrix_struct(lit(self._length), width, col("values"))
            )
        )
        diagonal = _to_block_matrix(
            copies, row, projection.shape, num_col_blocks, num_col_blocks
        )
        result_blocks = _blocks_to_dataframe(
            self._in_lanes(
                blocks, num_row_blocks, num_col_blocks, row % num_col_blocks
            ).multiply(diagonal)
        )

        def extract_row(row_offset: Column) -> Column:
            indices = sequence(row_offset, size("values") - 1, col("numRows"))
            return transform(indices, lambda i: col("values")[i])

        vectors = result_blocks.select(
            row,
            posexplode(transform(sequence(lit(0), col("numRows") - 1), extract_row)),
        )
        return vectors.select((first_block + row) * self._height + col("pos"), "col")


def _is_finite(column: str) -> Column:
    """Check that a vector is non-empty and all entries are finite. A null entry can make the NaN check return null."""
    vector = col(column).cast("array<double>")
    return (
        ~array_contains(vector, math.nan)
        & (array_min(vector) > -math.inf)
        & (array_max(vector) < math.inf)
    )


def _with_row_index(rows: DataFrame, index_col: str) -> DataFrame:
    """Add a contiguous zero-based row index. Rows are materialized first so that task retries cannot change it."""
    rows = materialize_and_cleanup(
        rows.withColumn(index_col, monotonically_increasing_id())
    )
    partition_col = temp_column_name()
    offset_col = temp_column_name()
    rows = rows.withColumn(partition_col, shiftright(index_col, _COUNTER_BITS))
    start = F.sum("count").over(Window.orderBy(partition_col)) - col("count")
    # One row per partition.
    offsets = (
        rows.groupBy(partition_col)
        .count()
        .select(
            partition_col,
            (start - shiftleft(partition_col, _COUNTER_BITS)).alias(offset_col),
        )
    )
    return (
        rows.join(broadcast(offsets), partition_col, "left")
        .withColumn(index_col, col(index_col) + col(offset_col))
        .drop(partition_col, offset_col)
    )


def _dense_matrix_struct(height: Column, width: int, values: Column) -> Column:
    """Build a dense ``matrix`` struct from row-major values, matching MLlib's storage schema."""
    null_array = lit(None).cast("array<int>")
    header = {
        "type": lit(1).cast("byte"),
        "numRows": height.cast("int"),
        "numCols": width,
    }
    return make_struct(
        **header,
        colPtrs=null_array,
        rowIndices=null_array,
        values=values,
        isTransposed=True,
    ).alias("matrix")


def _as_matrices(blocks: DataFrame) -> DataFrame:
    """Write the blocks partitioned by ``panel`` and read them back with ``matrix`` as a ``MatrixUDT``."""
    spark = blocks.sparkSession
    folder = new_scratch_dir(blocks.sparkSession)
    with releasing_shuffles(spark):
        blocks.write.parquet(folder, partitionBy="panel")
    schema = StructType(
        [*blocks.drop("matrix").schema, StructField("matrix", MatrixUDT())]
    )
    return spark.read.schema(schema).parquet(folder)


def _to_block_matrix(
    blocks: DataFrame,
    col_index: Column,
    block_shape: tuple[int, int],
    num_row_blocks: int,
    num_col_blocks: int,
) -> BlockMatrix:
    """Build a ``BlockMatrix`` inside the JVM to avoid serializing its values through Python.

    A multiplication runs as many tasks as its operands have partitions, so the input is padded with empty partitions
    to at least one per pair of block columns.
    """
    indexed_blocks = blocks.select(
        struct(col("row").cast("bigint"), col_index.cast("bigint")), "matrix"
    )
    height, width = block_shape
    matrix = callMLlibFunc(
        "createBlockMatrix",
        _pad_partitions(indexed_blocks, num_col_blocks**2),
        height,
        width,
        num_row_blocks * height,
        num_col_blocks * width,
    )
    return BlockMatrix(matrix, height, width)


def _pad_partitions(rows: DataFrame, min_partitions: int) -> DataFrame:
    """Append empty partitions to reach ``min_partitions`` without a shuffle."""
    num_missing = min_partitions - rows.rdd.getNumPartitions()
    if num_missing <= 0:
        return rows
    padding = rows.sparkSession.range(0, num_missing, 1, num_missing).filter("id < 0")
    return rows.union(
        padding.select(*(lit(None).cast(field.dataType) for field in rows.schema))
    )


def _blocks_to_dataframe(block_matrix: BlockMatrix) -> DataFrame:
    """Return each block's ``row``, ``numRows`` and column-major ``values``, without leaving the JVM."""
    blocks = callMLlibFunc(
        "getMatrixBlocks", block_matrix._java_matrix_wrapper._java_model
    ).toDF("place", "matrix")
    matrix = unwrap_udt("matrix")
    return blocks.select(
        col("place._1").alias("row"),
        *(matrix[name].alias(name) for name in ("numRows", "values")),
    )
