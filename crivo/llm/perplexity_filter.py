"""Filter documents by their perplexity under a language model trained on trusted text.

Based on Wenzek et al., "CCNet" (LREC 2020), with one change: each language's threshold is a
quantile of its held-out trusted documents rather than of the whole corpus. The filter therefore
rejects a small, known fraction of good text, and a clean corpus loses no more than that fraction.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log10,
    try_divide,
    xxhash64,
)

from crivo.llm.corpus import hash_bucket, select_texts
from crivo.llm.kneser_ney import fit_kneser_ney, compute_perplexities
from crivo.llm.skew import semi_join_ids
from crivo.operators.salting import salted_join
from crivo.scratch import Workspace

# Quantiles are computed from an exact histogram with this many bins per unit of log10(perplexity).
_HISTOGRAM_RESOLUTION = 1000


@dataclass(frozen=True)
class PerplexitySettings:
    """Settings for model training and threshold calibration.

    The model trains on three quarters of the trusted documents, capped at ``max_training_docs``.
    The rest are held out to calibrate thresholds at ``quantile``. Each language's quantile is
    shrunk toward the pooled quantile of all languages; the two are weighted equally when the
    language has ``prior_docs`` calibration documents.
    """

    order: int = 3
    max_training_docs: int = 5_000
    quantile: float = 0.995
    prior_docs: float = 20


def evaluate_perplexity_filter(
    docs: DataFrame,
    trusted: DataFrame,
    settings: PerplexitySettings = PerplexitySettings(),
) -> DataFrame:
    """Score each document and compare its perplexity with the threshold for its language.

    Returns one row per ``doc_id`` with ``lang``, the columns of ``compute_perplexities``,
    ``threshold``, ``kept`` and ``calibration_docs``, the number of documents in that language used
    to calibrate the threshold.

    ``trusted`` lists the ``doc_id`` of known good documents. A perplexity equal to the threshold is
    kept. A null or empty text is scored as just the end token. Rows that share an id are scored
    separately, summed, and evaluated under their minimum ``lang``. If there are no trusted
    documents to calibrate on, the threshold is null and all documents are kept.
    """
    with Workspace() as workspace:
        doc_langs = (
            select_texts(docs, "lang")
            .groupBy("doc_id")
            .agg(F.min("lang").alias("lang"))
        )
        trusted_docs = workspace.stage(
            doc_langs.join(trusted.select("doc_id"), "doc_id", "left_semi")
        )
        candidates = trusted_docs.where(hash_bucket(4, "doc_id") > 0).orderBy(
            xxhash64("doc_id")
        )
        training_ids = workspace.stage(
            candidates.select("doc_id").limit(settings.max_training_docs)
        )
        model = fit_kneser_ney(semi_join_ids(docs, training_ids), settings.order)
        scores = workspace.stage(compute_perplexities(docs, model))

        held_out = trusted_docs.join(training_ids, "doc_id", "left_anti").join(
            scores, "doc_id"
        )
        bin_index = floor(log10("perplexity") * _HISTOGRAM_RESOLUTION) + 1
        histogram = workspace.stage(
            held_out.groupBy("lang", bin_index.alias("step")).count()
        )
        pooled_histogram = histogram.withColumn("lang", lit(""))
        pooled_threshold = (
            _quantile_thresholds(pooled_histogram, settings.quantile)
            .agg(F.max("threshold"))
            .first()[0]
        )
        lang_thresholds = _quantile_thresholds(histogram, settings.quantile)

        lang_counts = doc_langs.groupBy("lang").agg(count("*").alias("n_rows"))
        joined = salted_join(
            doc_langs.join(scores, "doc_id"),
            lang_thresholds,
            ["lang"],
            "doc_id",
            "left",
            lang_counts,
        )
        calibration_docs = coalesce("docs", lit(0))
        prior = lit(pooled_threshold).cast("double")
        weight = try_divide(calibration_docs, calibration_docs + settings.prior_docs)
        threshold = prior * coalesce((col("threshold") / prior) ** weight, lit(1))
        is_kept = threshold.isNull() | (col("perplexity") <= threshold)
        result_cols = threshold.alias("threshold"), is_kept.alias("kept")
        result_cols += (calibration_docs.alias("calibration_docs"),)
        return workspace.keep(
            joined.select("doc_id", "lang", *scores.columns[1:], *result_cols)
        )


def _quantile_thresholds(histogram: DataFrame, quantile: float) -> DataFrame:
    """Return each ``lang``'s ``docs`` count and ``threshold``, its quantile bin's upper edge."""
    lang_window = Window.partitionBy("lang")
    bin_counts = histogram.groupBy("lang", "step").agg(F.sum("count").alias("count"))
    cumulative = bin_counts.select(
        "lang",
        "step",
        F.sum("count").over(lang_window.orderBy("step")).alias("covered"),
        F.sum("count").over(lang_window).alias("docs"),
    )
    upper_bins = cumulative.where(col("covered") >= quantile * col("docs")).groupBy(
        "lang", "docs"
    )
    return upper_bins.agg(
        F.pow(10, F.min("step") / _HISTOGRAM_RESOLUTION).alias("threshold")
    )
