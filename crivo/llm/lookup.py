"""Score texts against a word or n-gram lookup table that is too large to broadcast."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, coalesce, col, expr

from crivo.llm.batches import Columns, Ragged, map_partitions, slice_batches
from crivo.llm.words import splitmix64

MAX_FREQUENT_KEYS = 1 << 22

# Number of 64-bit cells in the Bloom filter. Each key sets three bits in one cell, at positions
# read from the key at the offsets in _BIT_SHIFTS.
_FILTER_CELLS = 1 << 19
_BIT_SHIFTS = (40, 46, 52)


def sum_weights(
    texts: DataFrame, key_fn: Callable[[pa.Array], Ragged], table: DataFrame
) -> DataFrame:
    """Return ``n_tokens``, ``n_found`` (table matches) and total ``weight`` for each ``doc_id``.

    ``key_fn`` maps each token of each text to a key. ``table`` must be staged and have a unique
    ``key``, its ``weight`` and its occurrence ``count``.

    The table stays partitioned by key and the lookups are joined to it. Two kinds of lookup are
    resolved before the shuffle: frequent keys, which would skew the partitions, and keys that a
    fixed-size Bloom filter rules out. A key is frequent if it occurs more than once and accounts
    for more than ``1 / MAX_FREQUENT_KEYS`` of all occurrences, which bounds the broadcast size.
    Spark splits the skewed partition of a key that is rare in the table but frequent in the texts.
    """
    total_count = table.agg(F.sum("count")).first()[0] or 0
    is_frequent = col("count") > max(total_count / MAX_FREQUENT_KEYS, 1)
    frequent = table.where(is_frequent).select("key", "weight").toArrow()
    frequent_keys, frequent_weights = (values.to_numpy() for values in frequent.columns)
    rare = table.where(~is_frequent).select("key", "weight")
    bloom = _build_bloom_filter(rare)

    def generate_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        index = pd.Index(frequent_keys)
        for batch in slice_batches(batches):
            doc_ids = batch["doc_id"].to_numpy()
            tokens = key_fn(batch["text"])
            keys = tokens.values.view(np.int64)
            row_indices = tokens.owners()
            positions = index.get_indexer(keys)
            is_hit = positions >= 0
            n_found = np.bincount(row_indices[is_hit], minlength=len(doc_ids))
            subtotals = np.bincount(
                row_indices[is_hit], frequent_weights[positions[is_hit]], len(doc_ids)
            )
            # Subtotal rows pass through the join under an arbitrary key; any match is ignored.
            yield doc_ids, splitmix64(doc_ids).view(
                np.int64
            ), tokens.lengths(), n_found, subtotals

            misses = np.flatnonzero(~is_hit)
            candidates = misses[_might_contain(bloom, keys[misses])]
            yield doc_ids[row_indices[candidates]], keys[candidates], *[
                pa.nulls(len(candidates))
            ] * 3

    schema = "doc_id long, key long, n_tokens long, n_found long, subtotal double"
    joined = map_partitions(
        texts.select("doc_id", "text"), generate_lookups, schema
    ).join(rare.hint("merge"), "key", "left")
    return joined.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(coalesce("n_found", col("weight").isNotNull().cast("long"))).alias(
            "n_found"
        ),
        F.sum(coalesce("subtotal", "weight")).alias("weight"),
    )


def _build_bloom_filter(table: DataFrame) -> np.ndarray:
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell = col("key").bitwiseAND(_FILTER_CELLS - 1).alias("cell")
    cells = table.groupBy(cell).agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
    bloom = np.zeros(_FILTER_CELLS, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, keys: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce([1 << ((keys >> shift) & 63) for shift in _BIT_SHIFTS])
    return bloom[keys & (_FILTER_CELLS - 1)] & masks == masks
