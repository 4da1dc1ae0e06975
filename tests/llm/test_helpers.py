"""Tests for word hashing, subword tokenization and skew-resistant joins."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit, nullif

from crivo.llm import lookup, skew
from crivo.llm.batches import slice_batches
from crivo.llm.corpus import select_texts
from crivo.llm.subwords import load_tokenizer
from crivo.llm.words import hash_lowercase_words, tokens_of
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    records,
    tokenize_words,
)
from tests.support.tables import make_df, get_physical_plan, rows

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text("aB's1é日 \t\n\r\x00\u00a0\u2003\u0085.", max_size=30), max_size=8
)


@given(EDGE_CASE_TEXT_LISTS)
@settings(max_examples=100)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = hash_lowercase_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [tokenize_words(text, lower=True) for text in texts]
    assert hashes.lengths().tolist() == list(map(len, expected))
    pairs = set(zip(sum(expected, []), hashes.values.tolist()))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)]
    assert len(set(hash_lowercase_words(pa.array(words)).values.tolist())) == 100


def test_cached_encoding_matches_reference_tokenizer(subwords, tokenizer):
    fragments = list("aB's1é日 \t\n\r\x00\u00a0\u2003\u0085.   ") + [
        "<|endoftext|>",
        "<|endof",
    ]
    rng = np.random.default_rng(0)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "\n" * 1_100_000 + "a",
        "\n" * 4097 + "a",
    ]
    texts += [
        "".join(fragments[i] for i in rng.integers(len(fragments), size=25))
        for _ in range(3000)
    ]
    texts += ["one"] * 1000 + ["one <|endof", "text|> two"]
    batches = pa.table({"text": texts}).to_batches(500)
    actual = [row.tolist() for _, ids in subwords.encode(batches) for row in ids]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_added_token_can_be_encoded_as_plain_text(tokenizer_file, tokenizer):
    batch = pa.record_batch({"text": ["one <|endoftext|> two"]})
    ((_, ids),) = load_tokenizer(tokenizer_file, match_added=False).encode([batch])
    assert (
        len(ids.values) == 9
        and tokenizer.decode(ids.values.tolist()) == "one <|endoftext|> two"
    )


def test_slice_batches_bounds_size_without_splitting_rows():
    texts = ["ab", "", "c" * 50, "de", "fg", "hi", ""]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], size=4)
    ]
    assert slices == [["ab", "", "c" * 50], ["de", "fg"], ["hi", ""]]


def test_exclusive_prefix_sum_matches_running_total(split_spark):
    df = split_spark.range(200).withColumn("key", nullif(col("id") % 3, lit(0)))
    result_df = skew.with_exclusive_prefix_sum(
        df, "key", floor(col("id") / 17), ["id"], col("id"), "sum"
    )
    for row_id, _, prefix_sum in rows(result_df):
        assert prefix_sum == sum(range(row_id % 3, row_id, 3))


@pytest.mark.parametrize("limit", [0, 100])
def test_semi_and_anti_joins_match_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_IDS", limit)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs_df = make_df(session, "doc_id long", [(1,), (2,), (2,), (3,), (None,)])
    ids_df = make_df(session, "id long", [(2,), (2,), (9,), (None,)])
    matched_df = skew.semi_join_ids(docs_df, ids_df)
    assert ("Broadcast" in get_physical_plan(matched_df)) == bool(limit)
    assert rows(matched_df) == [(2,), (2,)]
    assert sorted(rows(skew.anti_join_ids(docs_df, ids_df))) == [(1,), (3,)]


@pytest.mark.parametrize("frequent_keys", [1, 40, 1 << 22])
def test_sum_weights_matches_for_broadcast_and_join_lookups(
    spark, monkeypatch, frequent_keys
):
    monkeypatch.setattr(lookup, "MAX_FREQUENT_KEYS", frequent_keys)
    texts = [random_text(seed) for seed in range(12)] + [""]
    keys_per_doc = [row.view(np.int64).tolist() for row in tokens_of(pa.array(texts))]
    counts = Counter(sum(keys_per_doc[:6], []))
    weights_df = make_df(
        spark,
        "key long, count long, weight double",
        [(key, count, count / 4) for key, count in counts.items()],
    )
    actual = records(
        lookup.sum_weights(
            select_texts(make_documents(spark, texts)), tokens_of, weights_df
        )
    )
    assert [(row["n_tokens"], row["n_found"], row["weight"]) for row in actual] == [
        (
            len(doc_keys),
            sum(key in counts for key in doc_keys),
            sum(counts[key] for key in doc_keys) / 4,
        )
        for doc_keys in keys_per_doc
    ]
