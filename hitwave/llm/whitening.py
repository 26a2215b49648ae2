"""Whitening of embeddings: their leading principal components, scaled to unit variance.

The covariance matrix is never formed.  A Jacobi-Davidson solver asks for its products with
a few vectors at a time, and each product is one Spark job over the centred embeddings:
every task multiplies its own blocks, a few tasks add up the parts.  What the driver holds
depends on the number of dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegralType, StructField, StructType

from hitwave.llm.jacobi_davidson import largest_eigenpairs
from hitwave.llm.storage import WorkFolder

COMPONENTS = 8
#: Tasks that add up the parts of a product before they reach the driver.
ADDING_TASKS = 8
#: Share of the total variance below which a component is taken for rounding.
NO_VARIANCE = 1e-13


@dataclass
class Whitening:
    """What whitening learned: row count, sums per dimension, and the components as columns."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def apply(self, centred: np.ndarray) -> np.ndarray:
        return centred @ (self.components / np.sqrt(self.variances))


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is neither NULL nor empty and has finite entries only."""
    finite = F.forall(F.col(f"`{vector_col}`").cast("array<double>"), lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return rows.filter(F.coalesce(finite & (F.size(f"`{vector_col}`") > 0), F.lit(False)))


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """An Arrow list column of vectors of one length as a matrix, one row each."""
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)


def added_up(blocks: DataFrame, part, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of an array of the given shape that `part` computes from every stored block."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for block in batch.column(0):
                total += part(np.frombuffer(block.as_buffer()))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for value in batch.column(0):
                total += np.frombuffer(value.as_buffer()).reshape(shape)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = blocks.mapInArrow(compute, "total binary").repartition(ADDING_TASKS).mapInArrow(add, "total binary")
    return np.sum([np.zeros(shape), *(np.frombuffer(row["total"]).reshape(shape) for row in parts.collect())], axis=0)


def fit_whitening(vectors: DataFrame, size: int, work: WorkFolder, components: int = COMPONENTS) -> Whitening:
    """Learn from all rows of a column of usable vectors of one length.

    Components without variance are left out, so equal vectors have none.
    """

    blocks = packed(vectors, work)
    n, sums = moments(blocks, size)
    mean = sums / max(n, 1)

    def multiply(columns: np.ndarray) -> np.ndarray:
        def product(block: np.ndarray) -> np.ndarray:
            centred = block.reshape(-1, size) - mean
            return centred.T @ (centred @ columns)

        return added_up(blocks, product, columns.shape) / max(n, 1)

    total = float(added_up(blocks, lambda block: np.square(block.reshape(-1, size) - mean).sum(), ()) / max(n, 1))
    variances, directions = largest_eigenpairs(multiply, size, components)
    real = variances > NO_VARIANCE * max(total, np.finfo(float).tiny)
    return Whitening(n, sums, variances[real], directions[:, real], total)


def whitened_rows(rows: DataFrame, vector_col: str, model: Whitening) -> DataFrame:
    """Add `whitened`, an array with one value for each component, to rows of vectors."""
    mean, schema = model.sums / max(model.n, 1), StructType([*rows.schema.fields, StructField("whitened", ArrayType(DoubleType()))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.apply(matrix_of(batch.column(vector_col)) - mean)
            ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "whitened"])

    return rows.mapInArrow(apply, schema)


def packed(vectors: DataFrame, work: WorkFolder) -> DataFrame:
    """Write a column of vectors of one length as blocks of numbers, which are quick to read."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([matrix_of(batch.column(0)).tobytes()], pa.binary())], ["block"])

    return work.saved(vectors.mapInArrow(pack, "block binary"))


def moments(blocks: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """Number of packed vectors and their sum in each dimension."""
    counted = added_up(blocks, lambda block: np.append(block.reshape(-1, size).sum(axis=0), len(block) // size), (size + 1,))
    return int(counted[-1]), counted[:-1]


def identity_error(whitened: DataFrame, size: int, work: WorkFolder) -> float:
    """Largest difference between the covariance of a column of whitened arrays and identity."""
    blocks = packed(whitened, work)
    n, sums = moments(blocks, size)

    def products(block: np.ndarray) -> np.ndarray:
        centred = block.reshape(-1, size) - sums / n
        return centred.T @ centred

    return float(np.abs(added_up(blocks, products, (size, size)) / n - np.eye(size)).max())


def exact_deviation(vector: Column, model: Whitening) -> Column:
    """n squared times the squared distance of a vector of whole numbers from the mean."""
    sums = F.array(*(F.lit(int(s)).cast("long") for s in model.sums))
    apart = F.zip_with(vector.cast("array<long>"), sums, lambda x, s: x * F.lit(model.n).cast("long") - s)
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: total + a * a)


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and component.

    Returns the id, `component` (from 1, by falling variance), `n` (vectors learned from),
    `deviation`, `whitened` (the centred vector's coordinate over its standard deviation),
    `explained` (the component's share of all variance) and `identity_error` (how far the
    covariance of all results is from the identity, the same in every row).  `deviation` is
    n squared times the squared distance from the mean: exact for whole numbers, NULL for
    vectors of other types.

    Rows with a NULL or empty vector, or with a NULL or non-finite entry, are dropped, and
    so are vectors of another length than most have.  Repeated rows all count and all
    return.  There are fewer components than asked for where the vectors vary in fewer
    directions, and no rows if they don't vary at all.
    """
    work = WorkFolder(rows.sparkSession, "whitening")
    usable = usable_vectors(rows, vector_col).select(F.col(f"`{id_col}`").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"))
    lengths = usable.groupBy(F.size("vector").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    usable = usable.filter(F.size("vector") == size)
    model = fit_whitening(usable.select(F.col("vector").cast("array<double>")), size, work, components)
    deviation = exact_deviation(F.col("vector"), model) if isinstance(usable.schema["vector"].dataType.elementType, IntegralType) else F.lit(None).cast("long")
    whitened = work.saved(whitened_rows(usable, "vector", model).select("vec_id", deviation.alias("deviation"), "whitened"))
    found = len(model.variances)
    error = identity_error(whitened.select("whitened"), found, work) if found else 0.0
    each = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)) if found else F.array(F.lit(0.0))
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
    )
