"""Surrogate keys for the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    md5,
    octet_length,
    substr,
    unhex,
    when,
)

from watchmill.functions.formats import matches

# The null placeholder and separator match those used to hash keys in existing SQL warehouses.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"

_KEY_BYTES = 16


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 hash of the column values; the result is never null.

    A hash key can be computed directly from the natural key, so fact tables need no key lookups.
    """
    key_parts = [
        coalesce(col(name).cast("string"), lit(NULL_PLACEHOLDER)) for name in columns
    ]
    return md5(concat_ws(SEPARATOR, *key_parts))


def pack_key(key: Column) -> Column:
    """Encode a string as binary for shuffles and joins; surrogate keys shrink from 32 to 16 bytes.

    Shuffle compression is ineffective on hex digits. Other strings of 16 bytes or more get a
    one-byte prefix to prevent collisions.
    """
    return (
        when(octet_length(key) < _KEY_BYTES, key.cast("binary"))
        .when(matches(key, f"[0-9a-f]{{{2 * _KEY_BYTES}}}"), unhex(key))
        .otherwise(concat(lit(" "), key).cast("binary"))
    )


def unpack_key(packed_key: Column) -> Column:
    """Decode the output of `pack_key` back to the original string."""
    num_bytes = octet_length(packed_key)
    return (
        when(num_bytes < _KEY_BYTES, packed_key.cast("string"))
        .when(num_bytes == _KEY_BYTES, lower(F.hex(packed_key)))
        .otherwise(substr(packed_key, lit(2)).cast("string"))
    )


def pack_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Encode the given columns with `pack_key`."""
    return df.withColumns({name: pack_key(col(name)) for name in key_columns})


def unpack_keys(df: DataFrame, *key_columns: str) -> DataFrame:
    """Decode columns encoded by `pack_keys`."""
    return df.withColumns({name: unpack_key(col(name)) for name in key_columns})
