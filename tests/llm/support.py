"""Helpers for building small test corpora. All texts, labels and addresses are synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crivo.llm.corpus import SCHEMAS, WORD
from tests.support.tables import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "ré")
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = """
    score kept size key count n_rows shard slot target copies weight threshold toxic label draw
    set_id block group ids row col listed_id mixed_id rate is_training _salt _bucket""".split()


def random_text(seed: int, num_words: int = 80) -> str:
    """Generate random text with Zipf-like word frequencies."""
    weights = [1 / (rank + 3) for rank in range(len(VOCABULARY))]
    return " ".join(random.Random(seed).choices(VOCABULARY, weights, k=num_words))


def make_near_duplicate(text: str, num_edits: int, seed: int) -> str:
    """Return a near-duplicate of ``text`` with up to ``num_edits`` random words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"typo{rng.randrange(50)}"
    return " ".join(words)


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(WORD, (text or "").translate(_LOWER if lower else {}))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "a a a a a a a",
    "Ünï\u00a0cödé \u2003 日本語 😀\x00 \x00 \x1c it's  <|endoftext|>\n\n \u0085 é é",
    "x" * 20_000,
    random_text(999, 30_000),
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    langs: Sequence[str | None] = ("en",),
    sources: Sequence[str | None] = ("web",),
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0, assigning languages and sources round-robin."""
    data = [
        (
            doc_id,
            text,
            langs[doc_id % len(langs)],
            sources[doc_id % len(sources)],
            text and len(text) or None,
        )
        for doc_id, text in enumerate(texts)
    ]
    return make_df(spark, SCHEMAS["documents"], data).coalesce(2)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build ``EDGE_CASE_TEXTS`` documents plus a duplicated ID 50, a null ID and colliding columns."""
    extra_rows = [(50, random_text(50), "en", "web", 1)] * 2 + [
        (None, random_text(51), "en", "web", 1)
    ]
    docs_df = make_documents(
        spark, EDGE_CASE_TEXTS, ("en", None), ("web", None, "books")
    )
    docs_df = docs_df.union(make_df(spark, SCHEMAS["documents"], extra_rows)).coalesce(
        2
    )
    return docs_df.withColumns(dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("extra")))


EDGE_CASE_IDS = [*range(len(EDGE_CASE_TEXTS)), 50, 50]


def records(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(sort_key).to_pylist()
