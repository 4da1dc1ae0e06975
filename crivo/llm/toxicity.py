"""Toxicity detection with a convolutional classifier and per-language thresholds.

The classifier is trained on a bounded sample of the labelled documents and then scores every text
without truncation. Text is its only input; the language only selects the threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    floor,
    least,
    lit,
    octet_length,
    sequence,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from crivo.llm.batches import Columns, Ragged, map_partitions, map_slices, slice_batches
from crivo.llm.convolution import (
    NetworkConfig,
    TextClassifier,
    fit_classifier,
    hash_word_features,
)
from crivo.llm.corpus import hash_bucket, select_texts
from crivo.llm.words import hash_lowercase_words, distinct_shingles
from crivo.operators.salting import salted_join
from crivo.scratch import Workspace

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for classifier training and threshold calibration.

    The training sample is capped at ``sample_docs`` documents and ``sample_bytes`` of text per
    label. One in ``calibration_part`` labelled documents is held out to calibrate the thresholds.
    A language's own optimal threshold gets 50% weight when it has ``prior_docs`` held-out
    documents of the minority class.
    """

    network: NetworkConfig = NetworkConfig()
    sample_docs: int = 6_000
    sample_bytes: int = 16 << 20
    calibration_part: int = 10
    prior_docs: float = 20


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score`` (0 to 1), ``threshold`` and ``toxic`` for each row.

    ``calibration_docs`` is the number of held-out minority-class documents for the language.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and conflicting
    labels for an id resolve to 1. The threshold is inclusive. Null or empty text is scored as
    out-of-vocabulary text, and duplicate rows get the same score. Without labels, nothing is
    flagged as toxic.
    """
    raw_labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    valid_labels = (
        raw_labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    is_holdout = hash_bucket(settings.calibration_part, "doc_id") == 0
    classifier = train_classifier(docs, valid_labels.where(~is_holdout), settings)
    with Workspace() as workspace:
        scores = workspace.stage(score_texts(docs, classifier))
        thresholds = calibrate_language_thresholds(
            scores, valid_labels.where(is_holdout), settings.prior_docs
        )
        joined = salted_join(
            scores, workspace.stage(thresholds), ["lang"], "doc_id"
        ).drop("n_rows")
        return workspace.keep(
            joined.withColumn("toxic", col("score") >= col("threshold"))
        )


def train_classifier(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> TextClassifier:
    """Train the network on a bounded sample on one executor, collecting only its weights."""
    network = settings.network

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = fit_classifier(*_deduplicate_examples(batches), network)
        yield [model.buckets.to_numpy()], [model.embeddings.ravel()], [model.parameters]

    with Workspace() as workspace:
        sample = _bounded_sample(workspace, docs, labels, settings).repartition(1)
        schema = "buckets array<long>, embeddings array<float>, parameters array<float>"
        weights = map_partitions(
            sample.sortWithinPartitions("draw"), fit_partition, schema
        ).toArrow()
    if not len(weights):
        return fit_classifier([], np.empty(0), network)
    buckets, embeddings, parameters = (
        Ragged.of_lists(column).values for column in weights.columns
    )
    model = TextClassifier(network, buckets.astype(np.uint32))
    model.embeddings.flat, model.parameters[:] = embeddings, parameters
    return model


def _deduplicate_examples(
    batches: Iterator[pa.RecordBatch],
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashed texts and their labels, dropping near-duplicates of earlier texts.

    Otherwise the model would learn the benign words of a heavily duplicated toxic text as toxic.
    """
    texts, labels, sketches = [], [], []
    for batch in slice_batches(batches, size=1 << 20):
        texts.extend(hash_word_features(batch["text"]))
        labels.extend(batch["label"].to_pylist())
        shingles = distinct_shingles(hash_lowercase_words(batch["text"]), 5)
        sketches.extend(shingles.where(shingles.values % 8 == 0))
    hashes = np.concatenate([np.empty(0, np.uint64), *sketches])
    sketch = Ragged.of_lengths(hashes, list(map(len, sketches)))
    keep_mask = sketch.sums(pd.Index(hashes).duplicated()) <= sketch.lengths() / 2 + 1
    return list(compress(texts, keep_mask)), np.array(labels, float)[keep_mask]


def score_texts(docs: DataFrame, classifier: TextClassifier) -> DataFrame:
    """Score the full text of each row, returning ``doc_id``, ``lang`` and ``score``."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["lang"],
            classifier.scores(hash_word_features(batch["text"])),
        )

    schema = "doc_id long, lang string, score double"
    return map_slices(select_texts(docs, "lang"), score_batch, schema, size=1 << 20)


def calibrate_language_thresholds(
    scores: DataFrame, labels: DataFrame, prior_docs: float
) -> DataFrame:
    """Return ``n_rows``, ``threshold`` and ``calibration_docs`` (minority-class count) per ``lang``.

    A grid search in steps of 0.01 finds the threshold with the fewest errors on ``labels``,
    breaking ties by distance from the default. Each language's optimum is shrunk towards the
    pooled threshold of all languages, with ``prior_docs`` as the prior strength. The pooled
    threshold is shrunk towards the default in the same way.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    labelled = scores.join(labels, "doc_id", "left")
    bin_counts = labelled.groupBy("lang", score_bin.alias("step"), "label").count()
    histogram = collect_list(struct("step", "label", "count")).alias("histogram")
    lang_histograms = bin_counts.groupBy("lang").agg(
        F.sum("count").alias("n_rows"), histogram
    )
    pooled_histogram = (
        bin_counts.groupBy("step", "label")
        .agg(F.sum("count").alias("count"))
        .agg(histogram)
    )

    def count_docs(predicate: Callable[[Column], Column]) -> Column:
        matching_bins = F.filter("histogram", predicate)
        return aggregate(
            matching_bins, lit(0).cast("long"), lambda acc, x: acc + x["count"]
        )

    def evaluate_cutoff(cutoff: Column) -> Column:
        errors = count_docs(lambda x: (x.step >= cutoff) != (x.label == 1))
        threshold = cutoff / _THRESHOLD_STEPS
        return struct(
            errors, F.abs(threshold - DEFAULT_THRESHOLD), threshold.alias("value")
        )

    best = array_min(
        transform(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)), evaluate_cutoff)
    )
    clean_count = count_docs(lambda x: x.label == 0)
    toxic_count = count_docs(lambda x: x.label == 1)
    minority_count = least(clean_count, toxic_count)

    def shrink_towards(prior: float) -> Column:
        weight = coalesce(
            try_divide(minority_count, minority_count + prior_docs), lit(0)
        )
        return (prior + weight * (best["value"] - prior)).alias("threshold")

    (pooled_threshold,) = pooled_histogram.select(
        shrink_towards(DEFAULT_THRESHOLD)
    ).first()
    calibration_docs = minority_count.alias("calibration_docs")
    return lang_histograms.select(
        "lang", "n_rows", shrink_towards(pooled_threshold), calibration_docs
    )


def _bounded_sample(
    workspace: Workspace, docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample the lowest-hash documents of each label, up to the document and byte limits."""
    texts = select_texts(docs).withColumn("draw", xxhash64("doc_id", "text"))
    sizes = texts.select("doc_id", "draw", octet_length("text").alias("bytes"))
    eligible = sizes.where(col("bytes") <= settings.sample_bytes)
    candidates = workspace.stage(eligible.join(labels, "doc_id").distinct())
    clean, toxic = (
        candidates.where(col("label") == label)
        .orderBy("draw")
        .limit(settings.sample_docs)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("label").orderBy("draw"))
    flagged = clean.union(toxic).withColumn(
        "fits", cumulative_bytes <= settings.sample_bytes
    )
    sample_keys = flagged.where("fits").select("doc_id", "draw", "label")
    return texts.join(broadcast(sample_keys), ["doc_id", "draw"]).distinct()
