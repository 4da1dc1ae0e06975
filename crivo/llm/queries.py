"""Queries that run each corpus operator on full corpus tables with its production settings."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, floor, lit, transform, when

from crivo.llm.corpus import in_fold, read_corpus_table
from crivo.llm.jaccard_join import cluster_near_duplicates
from crivo.llm.lm_scoring import score_documents
from crivo.llm.mixing import mix_sources, prose_quality, assign_cyclic_weights
from crivo.llm.packing import pack_documents
from crivo.llm.perplexity_filter import evaluate_perplexity_filter
from crivo.llm.quality_rules import BASE_RULES, evaluate_quality_rules
from crivo.llm.sharding import exact_duplicate_links, shard_documents
from crivo.llm.subwords import load_tokenizer
from crivo.llm.top_k import top_inner_products
from crivo.llm.toxicity import DEFAULT_THRESHOLD, classify_toxicity
from crivo.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls, looks_like_spam

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_held_out = in_fold(2, 7)
    scores = score_documents(docs, ~is_held_out, load_tokenizer())
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        *count_cols,
        "base_score",
        "score",
        "n_subwords"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def perplexity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the perplexity filter, using documents labelled as good for the trusted set."""
    trusted = read_corpus_table(spark, sf_dir, "labels").where(col("quality") == 1)
    return evaluate_perplexity_filter(
        read_corpus_table(spark, sf_dir, "documents"), trusted
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, sf_dir, "documents"), load_tokenizer()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, with vectors quantized to 1/256."""
    components = col("embedding").cast("array<double>")
    quantized = transform(
        components, lambda x: when(F.abs(x) < math.inf, floor(256 * x))
    )
    vectors = read_corpus_table(spark, sf_dir, "embeddings").withColumn(
        "vector", quantized
    )
    queries = vectors.where(col("vec_id") % 50 == 0)
    return top_inner_products(queries, vectors, k=5, skip_own_id=True)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained on four fifths of the labels."""
    is_held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out)
    predictions = classify_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), labels
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        col("threshold").alias("language_threshold"),
        "calibration_docs",
        col("toxic").alias("rejected"),
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards, co-locating exact duplicates if they fit."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return shard_documents(docs, exact_duplicate_links(docs), shards=8).select(
        "doc_id",
        "size",
        col("crc32").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a corpus-sized mix."""
    mix = build_standard_mix(read_corpus_table(spark, sf_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def build_standard_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic ``SOURCE_WEIGHTS`` for at most three epochs, favouring prose."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), prose_quality(col("text"))
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page's URL based on ``URL_RULES`` or the spam rate of its template."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return classify_urls(pages, looks_like_spam(col("html")), URL_RULES)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main measures and flags for failing a base rule and passing all."""
    measure_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = evaluate_quality_rules(
        read_corpus_table(spark, sf_dir, "documents"), report=measure_names
    )
    # The base rules only compare reported measures, so they work on Spark columns as on arrays.
    too_short, repetitive = (rule.rejects(results) for rule in BASE_RULES)
    return results.select(
        "doc_id", *measure_names, (too_short | repetitive).alias("base_failed"), "kept"
    )
