"""Document log-probability scores from a self-attention model and a unigram baseline.

Both models are trained on every training document. The attention model uses local updates with
parameter averaging (McDonald et al., "Distributed Training Strategies for the Structured
Perceptron", 2010): in each phase, every group of documents trains from the shared parameters, and
Spark averages the results weighted by token count. The groups and their row order are determined by
hashes and token counts, so the model does not depend on the cluster or the input partitioning.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, pmod, xxhash64

from crivo.llm.attention import BATCH_WINDOWS, AttentionConfig, AttentionModel
from crivo.llm.batches import Columns, Ragged, map_partitions, map_slices, slice_batches
from crivo.llm.corpus import hash_bucket, select_texts
from crivo.llm.learning import Adam
from crivo.llm.lookup import sum_weights
from crivo.llm.subwords import SubwordTokenizer
from crivo.llm.words import tokens_of
from crivo.scratch import Workspace
from crivo.session import LOW_FOOTPRINT_SETTINGS, default_settings

_SLICES_PER_COUNT = 32
# Approximate tokens per minibatch (the ``lesson`` column). Windows are shuffled within a minibatch.
_MINIBATCH_TOKENS = 1 << 20
# Parameters are quantized to multiples of this step, so their sum is independent of the order.
_QUANTIZATION_STEP = 2.0**-36


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the attention model.

    Each epoch splits the documents across ``phases``, given as (data share, learning rate) pairs.
    The first phases are short, so the groups synchronize often before they train for longer.
    A group has about ``group_tokens`` tokens, or more if a phase would exceed ``max_groups``.
    """

    sizes: AttentionConfig = AttentionConfig()
    phases: tuple[tuple[int, float], ...] = (
        (1, 0.02),
        (3, 0.02),
        (12, 0.01),
        (48, 0.004),
    )
    epochs: int = 1
    batch_windows: int = BATCH_WINDOWS
    group_tokens: int = 5_000_000
    max_groups: int = 20_000
    seed: int = 0


def score_documents(
    docs: DataFrame,
    is_training: Column,
    tokenizer: SubwordTokenizer,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Return the ``unigram_scores`` columns, ``n_subwords`` and ``score`` for each ``doc_id``.

    ``score`` is the attention model's log10 probability of the ASCII-lowercased text, including
    the end-of-text token. A null or empty text consists of that token alone. Rows that share an id
    are trained on and scored separately, and their results are summed. Without training documents,
    all subwords are equally probable.
    """
    texts = select_texts(docs, coalesce(is_training, lit(False)).alias("is_training"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        lowercased = (
            batch.set_column(1, "text", pc.ascii_lower(batch["text"]))
            for batch in batches
        )
        for batch, ids in tokenizer.encode(lowercased):
            yield batch["doc_id"], batch["is_training"], ids.to_bytes()

    with Workspace() as work:
        baseline = unigram_scores(texts, col("is_training"))
        schema = "doc_id long, is_training boolean, ids binary"
        encoded = work.stage(map_partitions(texts, encode, schema))
        model = train_attention_model(encoded.where("is_training"), tokenizer, config)
        return work.keep(
            baseline.join(attention_scores(encoded, model, tokenizer), "doc_id")
        )


def unigram_scores(docs: DataFrame, is_training: Column) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for each ``doc_id``.

    The tokens of a text are its lowercased words plus an end-of-text token. Given N training tokens
    and vocabulary size V, a token with count c has probability (c + 1) / (N + V + 1), and is known
    if c > 0. ``base_score`` is the sum of the log10 probabilities.
    """
    with Workspace() as work:
        train_texts = select_texts(docs.where(is_training))
        partial_counts = map_partitions(
            train_texts, _count_tokens, "key long, count long"
        )
        counts = work.stage(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
        vocab_size, total_tokens = counts.agg(
            count("*"), coalesce(F.sum("count"), lit(0))
        ).first()
        weights = counts.withColumn("weight", log10(col("count") + 1))
        score = col("weight") - col("n_tokens") * math.log10(
            total_tokens + vocab_size + 1
        )
        scores = sum_weights(select_texts(docs), tokens_of, weights).select(
            "doc_id",
            "n_tokens",
            col("n_found").alias("n_known"),
            lit(total_tokens).cast("long").alias("train_tokens"),
            score.alias("base_score"),
        )
        return work.keep(scores)


def train_attention_model(
    encoded: DataFrame, tokenizer: SubwordTokenizer, config: TrainingConfig
) -> AttentionModel:
    """Train on all rows of ``doc_id`` and binary ``ids``, collecting only model-sized aggregates."""
    counts = _count_subwords(encoded, tokenizer)
    model = AttentionModel(counts, config.sizes, config.seed)
    total_shares = sum(share for share, _ in config.phases)
    for epoch in range(config.epochs):
        doc_hash = xxhash64("doc_id", lit(config.seed), lit(epoch))
        offset = 0
        for share, learning_rate in config.phases:
            phase_docs = encoded.where(
                pmod(doc_hash, lit(total_shares)).between(offset, offset + share - 1)
            )
            phase_tokens = max(counts.sum() * share / total_shares, 1)
            minibatches = _partition_minibatches(
                phase_docs, doc_hash, phase_tokens, config
            )
            model.parameters = _train_and_average(
                minibatches, phase_tokens, model, tokenizer.dtype, learning_rate, config
            )
            offset += share
    return model


def attention_scores(
    encoded: DataFrame, model: AttentionModel, tokenizer: SubwordTokenizer
) -> DataFrame:
    """Return ``n_subwords`` (including the end-of-text token) and ``score`` for each ``doc_id``."""
    dtype = tokenizer.dtype

    def score_batch(batch: pa.RecordBatch) -> Columns:
        ids = Ragged.of_bytes(batch["ids"], dtype)
        return batch["doc_id"], ids.lengths() + 1, model.log10_probabilities(ids)

    scored = map_slices(
        encoded, score_batch, "doc_id long, n_subwords long, score double", "ids"
    )
    return scored.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in scored.columns[1:])
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield token keys and counts, pre-aggregated across slices so Spark has fewer rows to sum."""
    keys = (
        tokens_of(batch["text"]).values.view(np.int64)
        for batch in slice_batches(batches)
    )
    counts = (
        pa.table([*np.unique(slice_keys, return_counts=True)], ["key", "count"])
        for slice_keys in keys
    )
    while chunk := list(islice(counts, _SLICES_PER_COUNT)):
        grouped = pa.concat_tables(chunk).group_by("key", use_threads=False)
        yield grouped.aggregate([("count", "sum")]).select(["key", "count_sum"]).columns


def _count_subwords(encoded: DataFrame, tokenizer: SubwordTokenizer) -> np.ndarray:
    """Count the occurrences of each subword id. The last entry counts end-of-text tokens."""
    vocab_size = tokenizer.size
    dtype = tokenizer.dtype

    def count_batch(batch: pa.RecordBatch) -> Columns:
        ids = Ragged.of_bytes(batch["ids"], dtype)
        counts = np.append(np.bincount(ids.values, minlength=vocab_size), len(ids))
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_slices(
        encoded.select("ids"), count_batch, "index long, amount double", "ids"
    )
    return _sum_vector_entries(partial_counts, vocab_size + 1)


def _partition_minibatches(
    encoded: DataFrame, doc_hash: Column, phase_tokens: float, config: TrainingConfig
) -> DataFrame:
    """Return the minibatch id (``lesson``) and ``ids``, with one sorted partition per group."""
    n_groups = min(math.ceil(phase_tokens / config.group_tokens), config.max_groups)
    n_minibatches = n_groups * math.ceil(phase_tokens / n_groups / _MINIBATCH_TOKENS)
    bucketed = encoded.select(
        hash_bucket(n_minibatches, doc_hash).alias("lesson"),
        doc_hash.alias("draw"),
        "ids",
    )
    partitioned = bucketed.repartitionById(
        n_groups, (col("lesson") % n_groups).cast("int")
    )
    return partitioned.sortWithinPartitions(bucketed.columns).drop("draw")


def _iter_minibatches(
    batches: Iterator[pa.RecordBatch], dtype: np.dtype
) -> Iterator[Ragged]:
    """Yield the subword ids of each minibatch, regardless of Arrow batch boundaries."""

    def iter_segments() -> Iterator[tuple[int, pa.Array]]:
        for batch in batches:
            minibatch_ids, starts = np.unique(batch["lesson"], return_index=True)
            for minibatch_id, (start, end) in zip(
                minibatch_ids, pairwise([*starts, len(batch)])
            ):
                yield minibatch_id, batch["ids"][start:end]

    for _, segments in groupby(iter_segments(), key=itemgetter(0)):
        yield Ragged.of_bytes(pa.concat_arrays([ids for _, ids in segments]), dtype)


def _train_and_average(
    minibatches: DataFrame,
    phase_tokens: float,
    model: AttentionModel,
    dtype: np.dtype,
    learning_rate: float,
    config: TrainingConfig,
) -> np.ndarray:
    """Run one training phase and return the token-weighted average of the groups' parameters.

    Each group emits its weighted parameters, followed by its weight as the last entry.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        local_model = copy.deepcopy(model)
        rng = np.random.default_rng(config.seed)
        n_tokens = 0
        optimizer = Adam(local_model.parameters, learning_rate)
        query_key = local_model.weights.query_key
        for ids in _iter_minibatches(batches, dtype):
            for batch in local_model.windows(ids, config.batch_windows, rng):
                optimizer.step(local_model.gradient(batch))
                # Without weight decay the attention scores grow until they are clipped, which
                # degrades the model and fills the gradient with slow subnormal numbers.
                query_key *= 1 - learning_rate
            n_tokens += len(ids.values) + len(ids)
        if n_tokens:
            weighted_params = (
                np.append(local_model.parameters.astype(float), 1)
                * n_tokens
                / phase_tokens
            )
            yield np.arange(len(weighted_params)), np.rint(
                weighted_params / _QUANTIZATION_STEP
            )

    group_params = map_partitions(
        minibatches, train_partition, "index long, amount double"
    )
    sums = _sum_vector_entries(group_params, len(model.parameters) + 1)
    return (sums[:-1] / sums[-1]).astype(np.float32) if sums[-1] else model.parameters


def _sum_vector_entries(entries: DataFrame, size: int) -> np.ndarray:
    with default_settings(entries.sparkSession, LOW_FOOTPRINT_SETTINGS):
        sums = entries.groupBy("index").agg(F.sum("amount").alias("amount")).toArrow()
    vector = np.zeros(size)
    vector[sums["index"].to_numpy()] = sums["amount"].to_numpy()
    return vector
