"""Joins that handle data skew by broadcasting small tables or salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from crivo.operators.columns import column
from crivo.scratch import stage

ROWS_PER_SALT = 20_000
MAX_SALTED_KEYS = 10_000
MAX_BROADCAST_BYTES = 256 << 20

_BYTES_PER_ROW = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Check the estimated data size against ``MAX_BROADCAST_BYTES``. File sizes are unreliable."""
    row_text = concat_ws("", *(column(name).cast("string") for name in df.columns))
    (size_bytes,) = df.agg(F.sum(octet_length(row_text) + _BYTES_PER_ROW)).first()
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left join ``rows`` to the lookup table ``entries``. Null keys never match.

    The lookup table is broadcast if it is small enough. Otherwise the rows are counted per key
    first, and hot keys are salted whether or not they have a match.
    """
    entries = stage(entries.dropna(subset=list(keys)))
    if fits_broadcast(entries):
        return null_safe_join(rows, broadcast(entries), keys, "left")
    key_counts_df = rows.groupBy(*keys).agg(count("*").alias("n_rows"))
    hot_keys_df = stage(key_counts_df.where(col("n_rows") > ROWS_PER_SALT))
    return salted_join(rows, entries, keys, spread_by, "left", hot_keys_df)


def salted_join(
    rows: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``groups_df``, salting hot keys. Null keys match each other.

    The ``n_rows`` column of ``sizes`` (by default ``groups_df``) gives the row count per key.
    Rows with a hot key are hashed on ``spread_by`` into buckets of about ``ROWS_PER_SALT``, and
    the matching group rows are replicated for each salt. Only the ``MAX_SALTED_KEYS`` largest
    keys are broadcast for salting; no other key can hold more than 0.01% of the rows.
    """
    hot_keys_df = (groups_df if sizes is None else sizes).where(
        col("n_rows") > ROWS_PER_SALT
    )
    top_keys_df = hot_keys_df.orderBy(desc("n_rows"), *keys).limit(MAX_SALTED_KEYS)
    salt_counts_df = top_keys_df.select(
        *keys, ceil(col("n_rows") / ROWS_PER_SALT).alias("_salts")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = null_safe_join(df, broadcast(salt_counts_df), keys, "left")
        return joined_df.withColumn("_salt", salt).drop("_salts")

    salted_df = add_salt(rows, pmod(xxhash64(spread_by), num_salts))
    replicated_df = add_salt(groups_df, explode(sequence(lit(0), num_salts - 1)))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the key columns of ``left``."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
