"""Build packed training sequences from raw documents: ``python corpus_pipeline.py CORPUS OUTPUT``.

Each stage consumes the full output of the previous one. All stages except the last return input
rows unchanged, including any extra columns. Every stage drops rows with a null ``doc_id``, treats
null text as empty, processes long text without truncation, and returns an empty DataFrame for empty
input. Ties are broken by ids, content and their hashes, so reruns are deterministic.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from crivo.llm.corpus import read_corpus_table
from crivo.llm.jaccard_join import drop_near_duplicates
from crivo.llm.mixing import repeat_documents
from crivo.llm.packing import assemble_sequences, pack_documents
from crivo.llm.quality_rules import evaluate_quality_rules
from crivo.llm.queries import build_standard_mix
from crivo.llm.skew import anti_join_ids
from crivo.llm.subwords import load_tokenizer
from crivo.llm.toxicity import classify_toxicity
from crivo.scratch import Workspace
from crivo.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold, and rows sharing their id."""
    classified_df = classify_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return anti_join_ids(docs, classified_df.where("toxic"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are empty or fail a quality rule, and rows sharing their id."""
    return anti_join_ids(docs, evaluate_quality_rules(docs).where("NOT kept"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row zero to three times with its original id."""
    return repeat_documents(docs, build_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into chunks with token ids, a checksum and positions."""
    return pack_documents(docs, load_tokenizer()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    prev_df = None
    with Workspace() as workspace:
        for _, stage in STAGES:
            docs = prev_df = workspace.stage(
                stage(spark, docs, sf_dir), replacing=prev_df
            )
        return workspace.keep(docs)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the padded sequences, as Parquet"
    )
    args = parser.parse_args()
    chunks_df = run(build_session("corpus-pipeline"), args.corpus)
    assemble_sequences(chunks_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
