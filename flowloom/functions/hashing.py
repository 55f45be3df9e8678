"""Deterministic hashing for reproducible random values and salting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType, DataType, StructType

from flowloom.functions.values import quoted


def keyed_hash(seed: int, namespace: str, *keys: Column | str) -> Column:
    """Return a uniformly distributed 64-bit hash of the seed, namespace and keys.

    Unlike ``rand``, the result does not depend on row order, partitioning, batching or task
    retries. Different namespaces produce independent values.
    """
    return xxhash64(lit(f"{seed}/{namespace}"), *keys)


def row_salt(schema: StructType, num_buckets: Column) -> Column:
    """Return a content-based salt in ``[0, num_buckets)`` that is stable across retries."""
    hashable_cols = [field.name for field in schema if _is_atomic_type(field.dataType)]
    return pmod(expr(f"xxhash64({', '.join(map(quoted, hashable_cols))})"), num_buckets)


def _is_atomic_type(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_atomic_type(field.dataType) for field in data_type)
    return isinstance(data_type, AtomicType)
