"""Column-expression helpers: everything here returns a ``Column`` built from Spark built-ins."""

from clickscrub.functions.columns import (
    allowed,
    count_nulls,
    half_even_k,
    is_plain_int32,
    synthetic_user_id,
)

__all__ = ["allowed", "count_nulls", "half_even_k", "is_plain_int32", "synthetic_user_id"]
