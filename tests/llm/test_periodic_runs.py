"""Tests for suffix trees and periodic runs against brute force. All texts are synthetic."""

import random
from itertools import combinations, groupby, product
from os.path import commonprefix

import numpy as np
import pytest

from crivo.llm.periodic_runs import RunCriteria, collapse_runs, find_periodic_runs
from crivo.llm.suffix_tree import SuffixTree
from tests.llm.support import (
    EDGE_CASE_IDS,
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    random_text,
    records,
    tokenize_words,
)


def reference_runs(
    words: list, criteria: RunCriteria = RunCriteria()
) -> list[tuple[int, int, int]]:
    """Find (start, length, period) runs by brute force, keeping each span's smallest period."""
    symbols = np.unique(words, return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // criteria.min_repeats + 1):
        matches = np.pad(symbols[period:] == symbols[:-period], 1)
        for start, end in (
            np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).tolist()
        ):
            length = end - start + period
            if length >= max(criteria.min_words, criteria.min_repeats * period):
                periods.setdefault((start, length), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def remove_repeated_words(
    words: list[str], runs: list[tuple[int, int, int]]
) -> list[str]:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [
        word for position, word in enumerate(words) if position not in dropped_positions
    ]


def nested_repeats(rng: random.Random, depth: int = 2) -> list[int]:
    """Generate a noisy sequence of nested repeats over a small alphabet."""
    if depth == 0:
        return rng.choices(range(4), k=rng.randint(1, 3))
    parts = (
        nested_repeats(rng, depth - 1) * rng.randint(1, 5)
        for _ in range(rng.randint(1, 3))
    )
    return [
        symbol for part in parts for symbol in part[: len(part) - rng.randint(0, 1)]
    ]


def test_suffix_ranks_and_longest_common_extensions_match_brute_force():
    rng = random.Random(1)
    for symbols in [[0], [0] * 9, *(nested_repeats(rng)[:60] + [0] for _ in range(60))]:
        tree = SuffixTree(symbols)
        positions = range(len(symbols) + 1)
        assert list(np.argsort(tree.ranks)) == sorted(
            positions, key=lambda start: symbols[start:]
        )
        pairs = list(combinations(positions, 2))
        expected = [len(commonprefix([symbols[i:], symbols[j:]])) for i, j in pairs]
        assert list(tree.extensions(*np.transpose(pairs))) == expected


def test_runs_match_brute_force_for_all_short_sequences():
    criteria = RunCriteria(min_words=1, min_repeats=2)
    binary_sequences = (
        sequence for size in range(11) for sequence in product(range(2), repeat=size)
    )
    for symbols in map(list, [*binary_sequences, *product(range(3), repeat=6)]):
        assert list(
            map(tuple, find_periodic_runs(symbols, criteria))
        ) == reference_runs(symbols, criteria)


@pytest.mark.parametrize(
    "criteria", [RunCriteria(), RunCriteria(7, 2), RunCriteria(10, 4)]
)
def test_nested_and_overlapping_runs_match_brute_force(spark, criteria):
    rng = random.Random(2)
    texts = [
        " ".join(f"wö{symbol}" for symbol in nested_repeats(rng, n % 4))
        for n in range(200)
    ]
    for period, length in product(range(1, 14), range(4, 44)):
        texts.append(" ".join(["first", *(str(n % period) for n in range(length))]))
    results = records(collapse_runs(make_documents(spark, texts), criteria))
    assert sum(len(row["runs"]) > 1 for row in results) > 20
    for text, row in zip(texts, results, strict=True):
        words = tokenize_words(text)
        runs = reference_runs(words, criteria)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert row["text"].split() == remove_repeated_words(words, runs)
        assert row["n_words"] - row["n_dropped"] == len(row["text"].split())


def test_collapse_removes_only_repeats_and_is_case_sensitive(spark):
    texts = [
        " Title\n\n" + "ha\tho " * 12 + "ha\r\nend ",
        "a A a a A A " * 2 + "a " * 23,
    ]
    first, second = records(collapse_runs(make_documents(spark, texts)))
    assert first["runs"] == [{"start": 1, "length": 25, "period": 2}]
    assert first["text"] == " Title\n\nha\tho\r\nend "
    assert (second["runs"], second["text"]) == ([], texts[1])


def test_handles_very_long_periods_and_runs(spark):
    chapter = " ".join(word for word, _ in groupby(random_text(3, 20_000).split()))
    results = records(
        collapse_runs(make_documents(spark, [f"{chapter} ! " * 3, "no " * 100_000]))
    )
    assert [row["text"] for row in results] == [f"{chapter} ! ", "no "]
    assert results[1]["runs"] == [{"start": 0, "length": 100_000, "period": 1}]


def test_edge_case_rows_are_not_collapsed(spark):
    docs = make_edge_case_documents(spark)
    results = records(collapse_runs(docs.withColumn("runs", docs["score"])))
    assert [row["doc_id"] for row in results] == EDGE_CASE_IDS
    assert [row["text"] for row in results] == [
        "",
        *EDGE_CASE_TEXTS[1:],
        random_text(50),
        random_text(50),
    ]
    assert not any(row["runs"] or row["n_dropped"] for row in results)
    assert records(collapse_runs(make_documents(spark, [None])))[0]["n_words"] == 0
    assert collapse_runs(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        RunCriteria(min_repeats=1)
