"""Tests for the pipeline stages on synthetic cases, edge-case rows and empty input."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from crivo.llm.corpus import SCHEMAS, read_corpus_table
from crivo.scratch import stage
from tests.llm.support import (
    EDGE_CASE_IDS,
    make_documents,
    make_near_duplicate,
    make_edge_case_documents,
    random_text,
    records,
)
from tests.llm.test_toxicity import make_labelled_texts
from tests.support.tables import arrow_table


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory, tokenizer_file) -> str:
    """Write 300 texts (every fourth toxic), a duplicate, a near-duplicate pair and a low-quality text."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts, labels = make_labelled_texts(300)
    texts += [
        texts[1],
        random_text(900, 200),
        make_near_duplicate(random_text(900, 200), 2, 0),
        random_text(7).replace(" ", " | "),
    ]
    docs = make_documents(spark, texts, sources=("a", "b", "c"))
    pq.write_table(docs.toArrow(), corpus_dir / "documents.parquet")
    label_rows = [(n, 1, label) for n, label in enumerate(labels[:200])]
    pq.write_table(
        arrow_table(SCHEMAS["labels"], label_rows), corpus_dir / "labels.parquet"
    )
    return str(corpus_dir)


def ids_after_each_stage(spark, docs, corpus_dir: str) -> list[list[int]]:
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(run_stage(spark, docs, corpus_dir))
        ids_by_stage.append(
            [row["doc_id"] for row in records(docs) if row.get("start", 0) == 0]
        )
    return ids_by_stage


def test_each_stage_affects_only_its_target_documents(spark, corpus):
    docs = read_corpus_table(spark, corpus, "documents")
    non_toxic, high_quality, deduplicated, mixed, packed = ids_after_each_stage(
        spark, docs, corpus
    )
    clean_ids = [n for n in range(300) if n % 4]
    assert non_toxic == [*clean_ids, 300, 301, 302, 303]
    assert high_quality == [*clean_ids, 300, 301, 302]
    assert deduplicated == [*clean_ids, 301]
    shares = [sum(n % 3 == source for n in mixed) / len(mixed) for source in range(3)]
    assert set(mixed) < set(deduplicated) and shares == pytest.approx(
        [5 / 8, 2 / 8, 1 / 8], abs=0.02
    )
    assert packed == mixed
    chunks = records(corpus_pipeline.run(spark, corpus))
    assert [chunk["doc_id"] for chunk in chunks if chunk["start"] == 0] == packed


def test_stages_handle_edge_case_rows_and_extra_columns(spark, corpus):
    non_toxic, high_quality, deduplicated, mixed, packed = ids_after_each_stage(
        spark, make_edge_case_documents(spark), corpus
    )
    assert set(non_toxic) <= set(EDGE_CASE_IDS) and non_toxic[-2:] == high_quality[
        -2:
    ] == [50, 50]
    assert deduplicated == sorted(set(high_quality)) and set(high_quality) <= {6, 8, 50}
    assert packed == mixed and mixed.count(50) == 3


def test_empty_input_produces_empty_output(spark, corpus):
    assert (
        ids_after_each_stage(spark, make_edge_case_documents(spark).limit(0), corpus)
        == [[]] * 5
    )
