"""Tests for first-fit decreasing against a linear search, and for sequence packing round trips."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from crivo.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    random_text,
    records,
)
from tests.support.tables import rows


@given(st.lists(st.integers(1, 10), max_size=40))
@settings(max_examples=100)
def test_first_fit_decreasing_matches_linear_search(sizes):
    bin_loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(
            n for n, load in enumerate(bin_loads) if load + sizes[item] <= 10
        )
        expected[item] = bin_index, bin_loads[bin_index]
        bin_loads[bin_index] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(sizes, int), 10))))
        == expected
    )


def test_edge_case_rows_round_trip_through_sequences(spark, subwords, tokenizer):
    chunks = pack_documents(
        make_edge_case_documents(spark), subwords, 256, group_bytes=50_000
    ).cache()
    assembled = records(assemble_sequences(chunks, 256, pad_id=7), "sequence_id")
    sequences = {row["sequence_id"]: row for row in assembled}
    chunks_by_doc = defaultdict(Counter)
    used_tokens = Counter()
    for chunk in records(chunks, "offset"):
        sequence = sequences[chunk["sequence_id"]]
        assert (
            chunk["offset"] == used_tokens[chunk["sequence_id"]] in sequence["offsets"]
        )
        used_tokens[chunk["sequence_id"]] += chunk["length"]
        ids = np.frombuffer(sequence["ids"], ID_TYPE)[chunk["offset"] :][
            : chunk["length"]
        ]
        chunks_by_doc[chunk["doc_id"], chunk["doc_tokens"]][
            chunk["start"], tuple(ids.tolist())
        ] += 1

    for sequence_id, sequence in sequences.items():
        padding = np.frombuffer(sequence["ids"], ID_TYPE)[used_tokens[sequence_id] :]
        assert padding.tolist() == [7] * (256 - sequence["n_tokens"])
    texts = {**dict(enumerate(EDGE_CASE_TEXTS)), 50: random_text(50)}
    assert sorted(doc_id for doc_id, _ in chunks_by_doc) == list(texts)
    for (doc_id, doc_tokens), chunk_counts in chunks_by_doc.items():
        *ids, eos_id = (token for _, chunk in sorted(chunk_counts) for token in chunk)
        assert (len(ids) + 1, eos_id, set(chunk_counts.values())) == (
            doc_tokens,
            0,
            {EDGE_CASE_IDS.count(doc_id)},
        )
        assert tokenizer.decode(ids, skip_special_tokens=False) == (texts[doc_id] or "")
        assert len(chunk_counts) == -(-doc_tokens // 256)


def test_packing_is_efficient_and_independent_of_partitioning(spark, subwords):
    docs = make_documents(
        spark, [random_text(n, 3 + n * n % 211 // (1 + n % 3)) for n in range(600)]
    )
    chunks = sorted(rows(pack_documents(docs, subwords, 512, group_bytes=80_000)))
    repacked_df = pack_documents(docs.repartition(3), subwords, 512, group_bytes=80_000)
    assert chunks == sorted(rows(repacked_df))
    assert sum(chunk[2] for chunk in chunks) > 0.97 * 512 * len(
        {chunk[4] for chunk in chunks}
    )


def test_duplicate_rows_are_distributed_across_groups(spark, subwords):
    docs = (
        make_documents(spark, ["a short text"] * 60)
        .selectExpr("7L AS doc_id", "text")
        .coalesce(1)
    )
    chunks = records(pack_documents(docs, subwords, group_bytes=200))
    assert len(chunks) == 60 and len({chunk["sequence_id"] for chunk in chunks}) > 15
