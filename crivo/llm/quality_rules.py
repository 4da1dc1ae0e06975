"""Heuristic quality rules, evaluated as a short-circuit cascade.

Evaluation of a document stops at the first rule that rejects it. Rules are ordered greedily from a
sample, by the number of remaining documents they reject per unit cost (Babu et al., "Adaptive
Ordering of Pipelined Stream Filters", SIGMOD 2004). The order affects the amount of work and which
rule is reported, but never which documents are kept.
"""

import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from crivo.llm.batches import Columns, map_slices
from crivo.llm.corpus import hash_bucket, select_texts
from crivo.llm.text_measures import Measures


@dataclass(frozen=True)
class QualityRule:
    """A named rule whose ``rejects`` predicate maps a batch's measures to a rejection mask."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


# The base rules apply to any language or genre; the others assume space-delimited prose.
BASE_RULES = (
    QualityRule("too_short", lambda m: m["n_words"] < 10),
    QualityRule("repetitive", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]),
)
RULES = (
    *BASE_RULES,
    QualityRule("repeated_lines", lambda m: m["n_dup_lines"] > 0.5 * m["n_lines"]),
    QualityRule("stuttering", lambda m: m["n_stutters"] > 0.4 * m["n_words"]),
    QualityRule(
        "symbols", lambda m: m["n_symbols"] > np.maximum(0.1 * m["n_words"], 3)
    ),
    QualityRule("short_words", lambda m: m["word_chars"] < 2 * m["n_words"]),
    QualityRule("long_words", lambda m: m["word_chars"] > 20 * m["n_words"]),
    QualityRule("shouting", lambda m: m["n_capitals"] > 0.5 * m["word_chars"]),
    QualityRule("numeric", lambda m: m["n_digits"] > 0.6 * m["word_chars"]),
)


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2_000,
) -> DataFrame:
    """Return ``doc_id``, the measures in ``report``, ``rejected_by`` and ``kept`` for each row.

    Measures not in ``report`` are computed lazily, only for texts that reach a rule that uses them.
    Null and empty texts have no words and are rejected as too short. A measure equal to its
    threshold passes, and duplicate rows get the same result.
    """
    ordered_rules = order_rules(docs, rules, sample_rows)

    def evaluate_batch(batch: pa.RecordBatch) -> Columns:
        measures = Measures(batch["text"])
        reported = [measures[name] for name in report]
        return batch["doc_id"], *reported, first_rejecting_rule(measures, ordered_rules)

    fields = ["doc_id long", *(f"{name} long" for name in report), "rejected_by string"]
    results = map_slices(select_texts(docs), evaluate_batch, ", ".join(fields))
    return results.withColumn("kept", col("rejected_by").isNull())


def first_rejecting_rule(measures: Measures, rules: Sequence[QualityRule]) -> pa.Array:
    """Return the name of the first rule that rejects each text. Rejected texts skip later rules."""
    reasons = np.full(len(measures), None, object)
    remaining = np.arange(len(measures))
    for rule in rules:
        if not len(remaining):
            break
        rejected = rule.rejects(measures)
        if rejected.any():
            reasons[remaining[rejected]] = rule.name
            remaining = remaining[~rejected]
            measures = measures.only(~rejected)
    return pa.array(reasons, pa.string())


def order_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int
) -> list[QualityRule]:
    """Order rules by descending rejections per unit cost, profiled on about ``sample_rows`` rows.

    Executors time each rule in isolation. Only totals per combination of failed rules are collected
    to the driver.
    """
    if len(rules) < 2:
        return list(rules)

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        rejection_masks, costs = [], []
        for rule in rules:
            start_time = time.thread_time()
            rejection_masks.append(rule.rejects(Measures(batch["text"])))
            costs.append(
                np.full(len(batch), (time.thread_time() - start_time) / len(batch))
            )
        return [
            np.flatnonzero(row).tolist() for row in np.transpose(rejection_masks)
        ], *costs

    texts = select_texts(docs)
    sample = texts.where(
        hash_bucket(max(texts.count() // sample_rows, 1), "doc_id") == 0
    )
    timing_cols = [f"seconds_{index}" for index in range(len(rules))]
    schema = ", ".join(
        ["failed array<int>", *(f"{name} double" for name in timing_cols)]
    )
    aggregations = [
        count("*").alias("docs"),
        *(F.sum(name).alias(name) for name in timing_cols),
    ]
    outcomes = (
        map_slices(sample, profile_batch, schema)
        .groupBy("failed")
        .agg(*aggregations)
        .collect()
    )
    seconds = [sum(outcome[name] for outcome in outcomes) for name in timing_cols]
    failure_counts = {frozenset(outcome.failed): outcome.docs for outcome in outcomes}
    return [rules[index] for index in greedy_rule_order(failure_counts, seconds)]


def greedy_rule_order(
    failure_counts: Mapping[frozenset[int], int], costs: Sequence[float]
) -> list[int]:
    """Return rule indices in greedy order, given the document count per set of failed rules."""
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    order: list[int] = []
    while remaining:
        rejection_counts: Counter[int] = Counter()
        for failed_rules, doc_count in failure_counts.items():
            if failed_rules.isdisjoint(order):
                rejection_counts.update(dict.fromkeys(failed_rules, doc_count))
        order.append(
            max(
                remaining,
                key=lambda index: rejection_counts[index] / max(costs[index], 1e-9),
            )
        )
        remaining.remove(order[-1])
    return order
