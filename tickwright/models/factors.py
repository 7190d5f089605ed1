"""Principal component analysis (PCA) of hourly returns.

With Z the hours-by-symbols matrix of standardized returns, the factors are the leading eigenvectors
of Z'Z. That matrix is quadratic in the number of symbols and is never materialized. Subspace
iteration finds the matching eigenvectors of ZZ' instead: Z stays partitioned by symbol, and each
iteration transfers only a block of vectors whose size is bounded by the number of hours.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline, stddev_pop, try_divide, when

from tickwright.operators.correlation import build_return_matrix, build_return_series
from tickwright.operators.scan import Batches
from tickwright.schemas import DOUBLE, INT, LONG, STRING, build_schema
from tickwright.storage.location import materialize

SYMBOLS_PER_BLOCK = 256
FACTOR_LOADING_SCHEMA = build_schema(
    factor_no=INT, symbol=STRING, loading=DOUBLE, variance_share=DOUBLE
)

# Oversampling the subspace makes the requested eigenvectors converge in a few iterations.
OVERSAMPLING_VECTORS = 45
MAX_ITERATIONS = 500
TOLERANCE = 1e-3
# Eigenvalues this small relative to the largest are floating-point noise and treated as zero.
RANK_CUTOFF = 1e-10


def compute_principal_factors(
    returns: DataFrame, num_factors: int = 3, min_hours: int = 8
) -> DataFrame:
    """Return each symbol's loading on each factor, and the factor's explained variance ratio."""
    series = materialize(build_return_series(_standardize_returns(returns, min_hours)))
    hourly_counts = (
        series.select(inline("returns")).groupBy("hour_no").count().toArrow()
    )
    if not len(hourly_counts):
        return returns.sparkSession.createDataFrame([], FACTOR_LOADING_SCHEMA)
    hours = np.sort(hourly_counts["hour_no"].to_numpy())
    # The sum of squares of a symbol's standardized returns equals their count.
    trace = hourly_counts["count"].to_numpy().sum()
    eigenvalues, eigenvectors = _compute_leading_eigenpairs(series, hours, num_factors)

    def compute_loadings(batches: Batches) -> Batches:
        for symbols, block in _iter_dense_blocks(batches, hours):
            for factor_index, loadings in enumerate(
                (block @ eigenvectors / np.sqrt(eigenvalues)).T
            ):
                factor_no = np.full(len(block), factor_index + 1, dtype=np.int32)
                variance_share = np.full(len(block), eigenvalues[factor_index] / trace)
                yield pa.record_batch(
                    [factor_no, symbols, loadings, variance_share],
                    names=FACTOR_LOADING_SCHEMA.names,
                )

    return series.mapInArrow(compute_loadings, FACTOR_LOADING_SCHEMA)


def _standardize_returns(returns: DataFrame, min_hours: int) -> DataFrame:
    log_return = col("log_return")
    window = Window.partitionBy("symbol")
    has_variance = F.max(log_return).over(window) > F.min(log_return).over(window)
    is_eligible = has_variance & (count("*").over(window) >= min_hours)
    z_score = try_divide(
        log_return - avg(log_return).over(window), stddev_pop(log_return).over(window)
    )
    return returns.withColumn("log_return", when(is_eligible, z_score)).filter(
        log_return.isNotNull()
    )


def _iter_dense_blocks(
    batches: Batches, hours: np.ndarray
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield blocks of up to ``SYMBOLS_PER_BLOCK`` symbols with their dense rows of Z'."""
    for batch in batches:
        for start in range(0, len(batch), SYMBOLS_PER_BLOCK):
            block = batch[start : start + SYMBOLS_PER_BLOCK]
            yield block["symbol"], build_return_matrix(
                block["returns"], hours, missing=0.0
            )


def _apply_gram(series: DataFrame, hours: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Multiply ZZ' by ``basis``, summing partial products over the partitions of Z."""

    def multiply_partition(batches: Batches) -> Batches:
        product = np.zeros(basis.shape)
        for _, block in _iter_dense_blocks(batches, hours):
            product += block.T @ (block @ basis)
        yield pa.record_batch(
            [np.arange(product.size), product.ravel()], names=["cell", "value"]
        )

    partial_products = series.mapInArrow(
        multiply_partition, build_schema(cell=LONG, value=DOUBLE)
    )
    cells = (
        partial_products.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return cells.sort_by("cell")["value"].to_numpy().reshape(basis.shape)


def _compute_leading_eigenpairs(
    series: DataFrame, hours: np.ndarray, num_eigenpairs: int
) -> tuple[np.ndarray, np.ndarray]:
    subspace_dim = min(len(hours), num_eigenpairs + OVERSAMPLING_VECTORS)
    product = np.random.default_rng(0).standard_normal((len(hours), subspace_dim))
    for _ in range(MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product = _apply_gram(series, hours, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        leading_indices = np.flatnonzero(eigenvalues > RANK_CUTOFF * eigenvalues[-1])[
            ::-1
        ][:num_eigenpairs]
        eigenvalues = eigenvalues[leading_indices]
        rotation = rotation[:, leading_indices]
        eigenvectors = basis @ rotation
        residuals = np.linalg.norm(
            product @ rotation - eigenvectors * eigenvalues, axis=0
        )
        if np.all(residuals <= TOLERANCE * eigenvalues):
            return eigenvalues, eigenvectors
    raise ArithmeticError(f"the factors did not converge in {MAX_ITERATIONS} passes")
