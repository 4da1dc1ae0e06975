"""Corpus table schemas and column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_replace,
    transform,
    xxhash64,
)

from crivo.sources.archive import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

WORD = r"[^\x20\x09-\x0D]+"
# Characters that are rare in prose and frequent in menus, markup and spam.
SYMBOLS = "#*$%&|<>"


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from the corpus directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(corpus_dir, table_name)
    )


def select_texts(docs_df: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping rows with a null ``doc_id``.

    Null text is replaced with an empty string.
    """
    return docs_df.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to ``fold``.

    The fold is the CRC-32 of the ``doc_id`` string modulo ``n_folds``, so any tool can reproduce it.
    """
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def count_words(text: Column) -> Column:
    """Count the words in a text, delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD)).cast("long")


def symbol_ratio(text: Column) -> Column:
    """Return the fraction of a text's bytes that are ``SYMBOLS``, or 0 for an empty text."""
    non_symbol_bytes = octet_length(regexp_replace(text, f"[{SYMBOLS}]+", ""))
    return (octet_length(text) - non_symbol_bytes) / greatest(
        octet_length(text), lit(1)
    )


def hash_bucket(n_buckets: int | Column, *cols: str | Column) -> Column:
    """Hash ``cols`` to a deterministic bucket in ``[0, n_buckets)``."""
    return pmod(xxhash64(*cols), lit(n_buckets))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]
