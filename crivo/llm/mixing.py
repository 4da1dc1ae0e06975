"""Mix sources to target weights using full epochs plus one weighted sample.

Sampling follows Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir" (2006): each
document gets an exponential random key with its quality as the rate, and the smallest keys are
selected. Only DataFrame operations are used, and the randomness is hash-based, so results are
deterministic across reruns and task retries.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    try_divide,
    when,
)

from crivo.llm.corpus import hash_bucket, symbol_ratio, select_texts, count_words
from crivo.llm.skew import with_exclusive_prefix_sum
from crivo.operators.ordering import with_row_index
from crivo.operators.salting import salted_join
from crivo.scratch import Workspace

_MIN_QUALITY = 1e-9
_RANDOM_RANGE = 1 << 52


def prose_quality(text: Column) -> Column:
    """Return a sampling weight that is 1 for plain prose and 0.5 at a symbol ratio of 1%."""
    return 1 / (1 + 100 * symbol_ratio(coalesce(text, lit(""))))


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, null last."""
    sources = select_texts(docs, "source").select("source").distinct()
    indexed = with_row_index(sources, [asc_nulls_last("source")], "place")
    weight = get(
        lit(list(map(float, pattern))), (col("place") % len(pattern)).cast("int")
    )
    return indexed.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    quality: Column,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each input row to include in the mix.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``, with sizes
    in words. A total of ``budget`` times the corpus size is allocated in proportion to ``weights``;
    unlisted sources have weight 0. Each target is capped at ``max_epochs`` times the source size,
    and the excess is redistributed to the other sources. A source contributes all its documents
    once per full epoch in its target, and the remainder is sampled without replacement. Documents
    are never split: the last one is included if more than half of it fits, so a source misses its
    target by at most half a document.

    Null and empty texts have size 0. Rows with a null, NaN or non-positive ``quality`` are sampled
    last. Duplicate rows are counted separately and are adjacent in the sampling order.
    """
    rate = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    uniform = (hash_bucket(_RANDOM_RANGE, "doc_id", lit(seed)) + 0.5) / _RANDOM_RANGE
    sampling_key = (-log(uniform) / col("rate")).alias("key")
    size = col("size")
    with Workspace() as workspace:
        texts = select_texts(docs, "source", rate.alias("rate"))
        word_count = count_words(col("text")).alias("size")
        keyed_docs = workspace.stage(
            texts.select("doc_id", "source", word_count, sampling_key)
        )
        sources = workspace.stage(_source_sizes(keyed_docs, weights))
        words_per_weight = _solve_words_per_weight(sources, budget, max_epochs)
        target = least(
            words_per_weight * col("weight"), max_epochs * col("source_size")
        )

        # Bucket by log(key) to avoid skew: log-exponential keys are spread out for any rates.
        bucket = floor(log("key") * math.sqrt(keyed_docs.count() + 1) / 8)
        cumulative = with_exclusive_prefix_sum(
            keyed_docs, "source", bucket, ["key", "doc_id", "size"], size, "before"
        )
        joined = salted_join(
            cumulative, sources.withColumn("target", target), ["source"], "doc_id"
        )
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        is_sampled = col("before") + size / 2 < col("target") - epochs * col(
            "source_size"
        )
        copies = (epochs + is_sampled.cast("long")).alias("copies")
        return workspace.keep(
            joined.select("doc_id", "source", "size", "source_size", "target", copies)
        )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by the ``copies`` of its ``doc_id`` in ``mix``.

    Rows that share an id all use the maximum ``copies`` for that id.
    """
    counts = mix.groupBy(col("doc_id").alias("mixed_id")).agg(
        F.max("copies").alias("copies")
    )
    repeated_ids = counts.select(
        explode(array_repeat("mixed_id", col("copies").cast("int")))
    )
    return docs.join(repeated_ids, docs["doc_id"] == repeated_ids["col"]).select(
        docs["*"]
    )


def _source_sizes(keyed_docs: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.select("source", col("weight").cast("double"))
    combined = keyed_docs.select("source", "size").unionByName(
        source_weights, allowMissingColumns=True
    )
    sources = combined.groupBy("source").agg(
        count("size").alias("n_rows"),
        F.sum("size").alias("source_size"),
        greatest(F.max("weight"), lit(0.0)).alias("weight"),
    )
    return sources.where(col("n_rows") > 0)


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: int
) -> float:
    """Find the words per unit weight by water-filling, so uncapped sources absorb the excess."""
    cap = max_epochs * col("source_size")
    level = 0.0
    while True:
        is_capped = level * col("weight") >= cap
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return level
        level = next_level
