"""An interpolated modified Kneser-Ney word model, estimated and applied with joins.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

    P(w | h) = (c(hw) - D(c(hw))) / c(h) + backoff(h) * P(w | h without its first word)

In log space the recursion expands to a sum: the floor probability of an unknown word, the backoff
of each known context, and the gain of each known n-gram over backing off. The model is therefore
stored as one weight per n-gram, and a text is scored by summing its n-gram weights in any order.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, shiftleft, shiftrightunsigned, when

from crivo.llm.batches import Columns, Ragged, map_slices
from crivo.llm.corpus import select_texts
from crivo.llm.lookup import sum_weights
from crivo.llm.words import (
    END_HASH,
    ROTATION_BITS,
    START_HASH,
    grams,
    lag_values,
    tokens_of,
)
from crivo.operators.salting import salted_join
from crivo.scratch import Workspace

# Discounts for counts of 1, 2 and 3+, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted n-gram model.

    ``weights`` holds one table per order, starting at 1, with ``key``, ``count`` and ``weight``.
    """

    weights: Sequence[DataFrame]
    log10_floor: float


def fit_kneser_ney(docs: DataFrame, order: int = 3) -> KneserNeyModel:
    """Fit a model on the lowercased words and end-of-text tokens of all texts.

    Texts are left-padded. The lowest order is interpolated with a uniform distribution over the
    vocabulary plus one unknown word. For an empty corpus, every token has probability 1.
    """
    with Workspace() as work:
        unigrams, *higher_orders = _count_ngrams(work, docs, order)
        ngrams = _with_discounts(unigrams)
        vocab_size, total, backoff = _aggregate_contexts(ngrams, []).fillna(1).first()
        uniform_prob = 1 / (vocab_size + 1)
        constants = {
            "total": lit(total),
            "backoff": lit(backoff),
            "lower": lit(uniform_prob),
        }
        probs = work.stage(
            _interpolate_probabilities(ngrams.withColumns(constants), _words(1)),
            replacing=unigrams,
        )

        weights, start_log_backoff = [], 0.0
        for size, counts in enumerate(higher_orders, 2):
            word_cols, ngrams = _words(size), _with_discounts(counts)
            contexts = work.stage(_aggregate_contexts(ngrams, word_cols[1:]))
            ngrams = work.stage(
                salted_join(ngrams, contexts, word_cols[1:], word_cols[0]),
                replacing=counts,
            )
            weights.append(
                work.keep(
                    _with_backoffs(
                        _to_ngram_weights(probs, size - 1), contexts, word_cols[1:]
                    )
                )
            )
            start_context = contexts.where(col(word_cols[1]) == START_HASH).first()
            start_log_backoff += (
                math.log10(start_context.backoff) if start_context else 0
            )
            work.release(contexts)

            lower_order = probs.selectExpr(
                *word_cols[:-1], "kinds AS n_rows", "p AS lower"
            )
            joined = salted_join(
                ngrams.drop("n_rows"), lower_order, word_cols[:-1], word_cols[-1]
            )
            probs = work.stage(
                _interpolate_probabilities(joined, word_cols), replacing=probs
            )
            work.release(ngrams)
        weights.append(work.keep(_to_ngram_weights(probs, order)))

    # Every text has one start and one end, so add the start backoffs to the end token's weight.
    end_adjustment = when(col("key") == END_HASH, start_log_backoff).otherwise(0)
    weights[0] = weights[0].withColumn("weight", col("weight") + end_adjustment)
    return KneserNeyModel(weights, math.log10(backoff * uniform_prob))


def compute_perplexities(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Return ``n_tokens``, ``log10_probability`` and ``perplexity`` for each ``doc_id``.

    The n-gram orders are joined sequentially, so only one needs shuffle disk space at a time.
    """
    with Workspace() as work:
        sums_by_order = (
            work.stage(
                sum_weights(select_texts(docs), partial(_ngram_keys, size=size), table)
            )
            for size, table in enumerate(model.weights, 1)
        )
        n_tokens = F.max("n_tokens")
        log10_probability = F.sum("weight") + n_tokens * model.log10_floor
        scores = (
            reduce(DataFrame.union, sums_by_order)
            .groupBy("doc_id")
            .agg(
                n_tokens.alias("n_tokens"),
                log10_probability.alias("log10_probability"),
                F.pow(10, -log10_probability / n_tokens).alias("perplexity"),
            )
        )
        return work.keep(scores)


def discounts(count_of_counts: Mapping[int, int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with counts 1-4."""
    if not all(count_of_counts.get(count) for count in (1, 2, 3, 4)):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
    estimates = tuple(
        n - (n + 1) * scale * count_of_counts[n + 1] / count_of_counts[n]
        for n in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _words(size: int) -> list[str]:
    """Return the n-gram column names: word 0 is the predicted word, word k is k positions earlier."""
    return [f"word_{lag}" for lag in range(size)]


def _ngram_keys(texts: pa.Array, size: int) -> Ragged:
    return grams(tokens_of(texts), size)


def _count_ngrams(work: Workspace, docs: DataFrame, order: int) -> list[DataFrame]:
    """Return one table of n-grams per order, starting at 1, with ``count`` and ``kinds``.

    ``kinds`` is the continuation count that the model uses: the number of distinct words preceding
    the n-gram. For the highest order it is the raw occurrence count.
    """

    def extract_ngrams(batch: pa.RecordBatch) -> Columns:
        columns = [tokens_of(batch["text"])]
        while len(columns) < order:
            columns.append(lag_values(columns[-1]))
        return [column.values.view(np.int64) for column in columns]

    schema = ", ".join(f"{word} long" for word in _words(order))
    tables = [
        map_slices(select_texts(docs), extract_ngrams, schema).withColumn(
            "count", lit(1)
        )
    ]
    aggregates = F.count("*").alias("kinds"), F.sum("count").alias("count")
    for size in range(order, 0, -1):
        tables.insert(0, work.stage(tables[0].groupBy(_words(size)).agg(*aggregates)))
    return tables[:-1]


def _with_discounts(counts: DataFrame) -> DataFrame:
    adjusted_count = col("kinds")
    d1, d2, d3_plus = discounts(
        dict(
            counts.where(adjusted_count <= 4).groupBy(adjusted_count).count().collect()
        )
    )
    discount = (
        when(adjusted_count == 1, d1).when(adjusted_count == 2, d2).otherwise(d3_plus)
    )
    return counts.withColumn("discount", discount)


def _aggregate_contexts(ngrams: DataFrame, context_cols: Sequence[str]) -> DataFrame:
    return ngrams.groupBy(*context_cols).agg(
        F.count("*").alias("n_rows"),
        F.sum("kinds").alias("total"),
        (F.sum("discount") / F.sum("kinds")).alias("backoff"),
    )


def _interpolate_probabilities(
    ngrams: DataFrame, word_cols: Sequence[str]
) -> DataFrame:
    backoff_prob = col("backoff") * col("lower")
    p = (col("kinds") - col("discount")) / col("total") + backoff_prob
    return ngrams.select(
        *word_cols,
        "kinds",
        "count",
        p.alias("p"),
        log10(p / backoff_prob).alias("gain"),
    )


def _to_ngram_weights(probs: DataFrame, size: int) -> DataFrame:
    return probs.select(
        _hash_ngram(_words(size)).alias("key"), "count", col("gain").alias("weight")
    )


def _with_backoffs(
    gains: DataFrame, contexts: DataFrame, context_cols: Sequence[str]
) -> DataFrame:
    combined = gains.union(
        contexts.select(_hash_ngram(context_cols), lit(0), log10("backoff"))
    )
    return combined.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("count", "weight"))
    )


def _hash_ngram(word_cols: Sequence[str]) -> Column:
    """Compute the same hash as ``grams`` from word columns ordered last word first."""
    key = lit(0)
    for lag, word in enumerate(word_cols):
        bits = lag * ROTATION_BITS % 64
        rotated = shiftleft(word, bits).bitwiseOR(shiftrightunsigned(word, -bits % 64))
        key = key.bitwiseXOR(rotated)
    return key
