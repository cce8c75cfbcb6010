"""Common factors in the hourly returns of all currency pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickboard.operators.returns import compute_hourly_returns
from tickboard.operators.series import Series
from tickboard.session import reliable_checkpoint, create_empty_df

_SCHEMA = "factor_no int, currency_pair string, eigenvalue double, loading double"

# Oversampling widens the effective spectral gap, which reduces the passes over the returns.
_OVERSAMPLING_VECTORS = 29
_BLOCKS_BEFORE_RESTART = 12
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-11


def compute_return_factors(
    ticks: DataFrame, n_factors: int = 3, min_moves: int = 3
) -> DataFrame:
    """Compute the leading eigenvectors of the returns' Gram matrix, as a ``loading`` per pair.

    Only pairs with at least ``min_moves`` non-zero returns are included. Each pair's returns are
    scaled to unit norm and are not centred; a missing return counts as 0. The Gram matrix is never
    materialized: Spark multiplies a few vectors by the sparse returns, and only those vectors are
    collected to the driver.
    """
    spark = ticks.sparkSession
    returns = reliable_checkpoint(
        compute_hourly_returns(ticks).filter("log_return != 0")
    )
    norms = (
        returns.groupBy("currency_pair")
        .agg(
            F.count("*").alias("n"),
            F.sqrt(F.sum(F.col("log_return") ** 2)).alias("length"),
        )
        .filter(F.col("n") >= min_moves)
    )
    pairs = reliable_checkpoint(Series(norms, [], ["currency_pair"]).numbered("place"))
    n_pairs = pairs.count()
    if n_pairs == 0:
        return create_empty_df(spark, _SCHEMA)

    value = (F.col("log_return") / F.col("length")).alias("value")
    scaled = reliable_checkpoint(
        returns.join(pairs, "currency_pair").select("hour_start", "place", value)
    )
    eigenvalues, loadings = compute_leading_eigenvectors(
        partial(_multiply_gram_matrix, scaled), n_pairs, n_factors
    )
    pair_idx, factor_idx = (index.ravel() for index in np.indices(loadings.shape))
    loadings_table = pa.table(
        {
            "place": pair_idx + 1,
            "factor_no": pa.array(factor_idx + 1, pa.int32()),
            "eigenvalue": eigenvalues[factor_idx],
            "loading": loadings[pair_idx, factor_idx],
        }
    )
    pair_loadings = pairs.join(spark.createDataFrame(loadings_table), "place")
    return pair_loadings.select("factor_no", "currency_pair", "eigenvalue", "loading")


def compute_leading_eigenvectors(
    matmul: Callable[[np.ndarray], np.ndarray], dim: int, n_vectors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find a symmetric matrix's leading eigenpairs by matrix-free block Lanczos with restarts."""
    block_size = min(n_vectors + _OVERSAMPLING_VECTORS, dim)
    basis = products = np.empty((dim, 0))
    directions = np.random.default_rng(0).normal(size=(dim, block_size))
    for _ in range(_MAX_ITERATIONS):
        block = np.linalg.qr(np.hstack([basis, directions]))[0][:, basis.shape[1] :]
        basis, products = np.hstack([basis, block]), np.hstack(
            [products, matmul(block)]
        )
        eigenvalues, eigenvectors = (
            arr[..., ::-1] for arr in np.linalg.eigh(basis.T @ products)
        )
        basis, products = basis @ eigenvectors, products @ eigenvectors
        directions = (products - basis * eigenvalues)[:, :block_size]
        if np.linalg.norm(directions[:, :n_vectors]) <= _TOLERANCE * eigenvalues[0]:
            return eigenvalues[:n_vectors], basis[:, :n_vectors]
        if basis.shape[1] >= _BLOCKS_BEFORE_RESTART * block_size:
            basis, products = basis[:, : 2 * block_size], products[:, : 2 * block_size]
    raise ArithmeticError(f"the factors did not settle in {_MAX_ITERATIONS} passes")


def _multiply_gram_matrix(scaled: DataFrame, block: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix by ``block`` using two joins, aggregating by hour, then by pair."""
    columns = {f"v{i}": column for i, column in enumerate(block.T)}
    sums = [F.expr(f"sum(value * {name}) AS {name}") for name in columns]
    by_pair = pa.table({"place": np.arange(len(block)) + 1, **columns})
    weighted = scaled.join(scaled.sparkSession.createDataFrame(by_pair), "place")
    by_hour = weighted.groupBy("hour_start").agg(*sums)
    result = scaled.join(by_hour, "hour_start").groupBy("place").agg(*sums).toArrow()
    return np.column_stack(result.sort_by("place").drop_columns("place").columns)
