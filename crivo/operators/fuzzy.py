"""Exact edit-distance joins that use hash signatures for blocking instead of a cross join.

Each reference name is split into chunks. An edit affects at most one chunk, so a misspelling
contains all the others, each shifted by at most a few characters. Both sides hash their text once
per combination of omitted chunks, and only rows with equal signatures are compared. A signature
covers nearly the whole name, so a common first word alone produces no candidate pairs. The number
of signatures per name is bounded regardless of its length.
"""

import json
from collections.abc import Sequence
from itertools import accumulate, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    from_json,
    greatest,
    levenshtein,
    lit,
    struct,
    substr,
    xxhash64,
)

from crivo.operators.tables import spread, union_by_name
from crivo.scratch import stage

# Chunks are two characters wide, and wider only when a name would otherwise exceed MAX_CHUNKS.
MIN_CHUNK_WIDTH = 2
MAX_CHUNKS = 16


def find_closest_matches(
    query_df: DataFrame,
    query_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_edits: int,
) -> DataFrame:
    """Return each distinct ``query_col`` value, its ``edit_distance`` and closest reference row.

    Ties are broken by the reference columns in ascending order. Unmatched values are omitted. Most
    typos are a single edit, so larger distances are searched only for values still unmatched.
    """
    unmatched_df = query_df.select(query_col)
    matches = []
    for edits in range(1, max_edits + 1):
        closest = F.min(struct("edit_distance", *reference_df.columns)).alias("closest")
        pairs_df = edit_distance_join(
            unmatched_df, query_col, reference_df, reference_col, edits
        )
        matches.append(
            stage(
                pairs_df.groupBy(query_col).agg(closest).select(query_col, "closest.*")
            )
        )
        unmatched_df = unmatched_df.join(matches[-1], query_col, "anti")
    return union_by_name(*matches)


def edit_distance_join(
    query_df: DataFrame,
    query_col: str,
    reference_df: DataFrame,
    reference_col: str,
    max_edits: int,
) -> DataFrame:
    """Join the rows where ``query_col`` is within ``max_edits`` edits of ``reference_col``.

    Adds ``edit_distance``, the number of single-character insertions, deletions and substitutions.
    """
    length_deltas = [
        deltas
        for deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits)
        if sum(map(abs, deltas)) <= max_edits
    ]
    probe_df = _with_signatures(query_df, query_col, length_deltas)
    target_df = _with_signatures(reference_df, reference_col, [(0,) * max_edits])

    # Force a sort-merge join: Spark's size estimates ignore the signature fan-out, so it could
    # otherwise broadcast a large table.
    return (
        probe_df.join(target_df.hint("merge"), "_signature")
        .drop("_signature")
        .withColumn("edit_distance", levenshtein(query_col, reference_col, max_edits))
        .where(col("edit_distance") >= 0)
        .distinct()
    )


def _with_signatures(
    df: DataFrame, text_col: str, length_deltas: Sequence[Sequence[int]]
) -> DataFrame:
    """Explode each row into one signature per combination of edited chunks and length changes.

    Each edit pattern lists its unedited segments as (first chunk, end chunk, character shift).
    """
    num_edits = len(length_deltas[0])
    patterns = [
        list(
            zip(
                [0, *(n + 1 for n in edited)],
                [*edited, MAX_CHUNKS],
                accumulate(deltas, initial=0),
            )
        )
        for edited, deltas in product(
            combinations(range(MAX_CHUNKS), num_edits), length_deltas
        )
    ]
    segments = [col("_choice")[i] for i in range(num_edits + 1)]
    last_edited_chunk = segments[-1][0] - 1
    total_delta = segments[-1][2]
    text = col(text_col)
    length = col("_unspoilt_length")
    width = col("_width")

    def extract_segment(segment: Column) -> Column:
        first_chunk, end_chunk, shift = (segment[i] for i in range(3))
        return substr(
            text, first_chunk * width + shift + 1, (end_chunk - first_chunk) * width
        )

    signature = xxhash64(
        length, *(segment[0] for segment in segments), *map(extract_segment, segments)
    )
    pattern_array = from_json(lit(json.dumps(patterns)), "array<array<array<int>>>")
    return (
        spread(df, text_col)
        .withColumn("_length", F.length(text))
        .withColumn("_choice", explode(pattern_array))
        .withColumn("_unspoilt_length", col("_length") - total_delta)
        .withColumn("_width", greatest(ceil(length / MAX_CHUNKS), lit(MIN_CHUNK_WIDTH)))
        .where((last_edited_chunk * width < length) | (last_edited_chunk < num_edits))
        .select(*df.columns, signature.alias("_signature"))
    )
