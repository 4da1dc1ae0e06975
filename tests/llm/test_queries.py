"""Tests for the corpus queries on the sample tables."""

from pathlib import Path
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from crivo.llm import queries, sql
from crivo.llm.corpus import SCHEMAS
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, records
from tests.support.tables import assert_same_rows


def run_sql(corpus_dir: str, statement: str):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def run_query_with_labels(query, spark, corpus_dir: str) -> pd.DataFrame:
    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet")
    return query(spark, corpus_dir).toArrow().to_pandas().merge(labels, on="doc_id")


def test_nearest_embeddings_match_reference_sql(spark, sample_archive):
    result_df = queries.nearest_embeddings(spark, sample_archive)
    assert_same_rows(result_df, run_sql(sample_archive, sql.NEAREST_EMBEDDINGS))


def test_source_mix_matches_sql_sizes_and_approximates_targets(spark, sample_archive):
    mix = queries.source_mix(spark, sample_archive)
    sizes = mix.select("doc_id", "size", "source_size")
    assert_same_rows(sizes, run_sql(sample_archive, sql.SOURCE_SIZES))
    sources = mix.toArrow().to_pandas().groupby(["source_size", "target"])
    assert sum(target - size for (size, target), _ in sources) == pytest.approx(
        0, abs=1e-6
    )
    for (_, target), group in sources:
        assert abs(group["taken"].sum() - target) <= group["size"].max() / 2


def test_toxicity_is_accurate_on_held_out_labels(spark, sample_archive):
    larger_corpus_dir = str(Path(sample_archive).with_name("sf0.1"))
    held_out = run_query_with_labels(
        queries.toxicity_scores, spark, larger_corpus_dir
    ).query("held_out")
    positive_rates = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.02


@pytest.mark.parametrize("query", [queries.perplexity_verdicts, queries.rule_verdicts])
def test_quality_filters_agree_with_labels(spark, sample_archive, query):
    pass_rates = (
        run_query_with_labels(query, spark, sample_archive)
        .groupby("quality")["kept"]
        .mean()
    )
    assert pass_rates[1] > 0.93 and pass_rates[0] < 0.25


def test_sequences_need_little_padding(spark, sample_archive, tokenizer_file):
    chunks = queries.packed_pieces(spark, sample_archive).toArrow().to_pandas()
    assert chunks.groupby("sequence_id")["length"].sum().mean() > 0.98 * 1024


def test_chunk_checksums_match_tokenizer_output(spark, tmp_path, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "one <|endoftext|> two", "<|endoftext|>" * 1500]
    pq.write_table(
        make_documents(spark, texts).toArrow(), tmp_path / "documents.parquet"
    )
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    chunks = records(queries.packed_pieces(spark, str(tmp_path)))
    assert sum(chunk["length"] for chunk in chunks) == sum(map(len, token_ids))
    for chunk in chunks:
        doc_token_ids = np.array(token_ids[chunk["doc_id"]], "<u4")
        expected = len(doc_token_ids), crc32(
            doc_token_ids[chunk["start"] :][: chunk["length"]]
        )
        assert (chunk["doc_tokens"], chunk["ids_crc32"]) == expected


def test_training_halves_held_out_perplexity(spark, sample_archive, tokenizer):
    scores = queries.language_model_scores(spark, sample_archive).toArrow().to_pandas()
    docs = scores.merge(pd.read_parquet(f"{sample_archive}/documents.parquet"))
    assert list(docs["held_out"]) == [
        crc32(b"%d" % doc_id) % 7 == 2 for doc_id in docs["doc_id"]
    ]

    def encode_texts(texts: pd.Series) -> np.ndarray:
        lowercased = [text.encode().lower().decode() for text in texts.fillna("")]
        return np.concatenate(
            [[*encoding.ids, 50257] for encoding in tokenizer.encode_batch(lowercased)]
        )

    counts = np.bincount(encode_texts(docs["text"][~docs["held_out"]])) + 0.01
    held_out = docs[docs["held_out"]]
    unigram_log_probs = np.log10(counts / counts.sum())[encode_texts(held_out["text"])]
    assert held_out["n_subwords"].sum() == len(unigram_log_probs)
    assert (
        10
        ** (
            (unigram_log_probs.sum() - held_out["score"].sum()) / len(unigram_log_probs)
        )
        < 0.5
    )


def test_base_rule_failures_match_reported_metrics(spark, sample_archive):
    results = queries.rule_verdicts(spark, sample_archive).toArrow().to_pandas()
    failed = (results["n_words"] < 10) | (
        100 * results["n_repeat_words"] > 20 * results["n_words"]
    )
    assert (
        failed.any()
        and failed.equals(results["base_failed"])
        and not results["kept"][failed].any()
    )


def test_exact_duplicates_share_component_and_shard(spark, sample_archive):
    docs = pd.read_parquet(f"{sample_archive}/documents.parquet")
    for query in (queries.near_duplicate_classes, queries.balanced_shards):
        docs = docs.merge(
            query(spark, sample_archive).toArrow().to_pandas(), validate="1:1"
        )
    assert (docs.groupby("text")[["component_id", "shard"]].nunique() == 1).all(
        axis=None
    )
    assert (docs["n_links"] >= docs.groupby("text")["text"].transform("size") - 1).all()
    sizes = docs.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(8)) and sizes.max() < 1.01 * sizes.min()


def test_url_verdicts_use_explicit_rules_then_fall_back_to_templates(
    spark, sample_archive
):
    results = queries.url_verdicts(spark, sample_archive).toArrow().to_pandas()
    assert len(results) == len(pd.read_parquet(f"{sample_archive}/pages.parquet"))
    rule_verdicts = results["rule"].map(
        {rule.name: rule.verdict for rule in queries.URL_RULES}
    )
    template_verdicts = (results["purity"] >= 0.7).map({True: "block", False: "allow"})
    assert rule_verdicts.notna().any() and list(results["verdict"]) == list(
        rule_verdicts.fillna(template_verdicts)
    )
