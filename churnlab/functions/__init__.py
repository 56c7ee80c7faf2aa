"""Column expressions shared by the operators (all JVM-side built-ins)."""

from churnlab.functions.columns import (
    first_failure,
    hash_bucket,
    is_floating,
    is_missing,
    valid_number,
)

__all__ = ["first_failure", "hash_bucket", "is_floating", "is_missing", "valid_number"]
