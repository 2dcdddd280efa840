"""Column expressions for latent factor vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, forall, size


def is_finite_vector(column: str, rank: int) -> Column:
    """Check that the array has exactly ``rank`` elements and that none is null, NaN or infinite."""
    return (size(column) == rank) & forall(
        column, lambda value: F.abs(value) < float("inf")
    )


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product in double precision, returning null if either vector is null.

    The sum is unrolled because ``aggregate`` and ``zip_with`` do not support code generation.
    """
    return expr(
        " + ".join(
            f"double({left}[{dim}]) * double({right}[{dim}])" for dim in range(rank)
        )
    )


def vector_row_bytes(rank: int) -> int:
    """Estimate an upper bound on the size in bytes of a row with an id and a vector."""
    return 48 + 8 * rank
