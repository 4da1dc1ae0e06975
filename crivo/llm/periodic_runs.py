"""Detect and collapse consecutive verbatim repetition, typical of looping generators and scrapers.

A *run* is a maximal periodic span: no adjacent word extends it with the same smallest period. By
Bannai et al., "The 'Runs' Theorem" (2017), every run has a period that is the longest Lyndon word
at its position, under either the word ordering or its reverse. This gives two candidates per word,
and suffix trees of the text and the reversed text extend each one right and left in constant time.
Runs of any period are therefore found, regardless of text length.
"""

import math
import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crivo.llm.batches import Columns, Ragged, map_slices
from crivo.llm.corpus import WORD, select_texts
from crivo.llm.suffix_tree import SuffixTree
from crivo.llm.words import grams, hash_words

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = """
    doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>,
    n_dropped long, text string"""
_WORD_SPLIT_PATTERN = re.compile(f"({WORD})".encode())


@dataclass(frozen=True)
class RunCriteria:
    """A run qualifies if it spans at least ``min_words`` words and ``min_repeats`` periods."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self) -> None:
        if self.min_words < 1 or self.min_repeats < 2:
            raise ValueError(
                f"a run has words, and holds its period at least twice: {self}"
            )


def collapse_runs(docs: DataFrame, criteria: RunCriteria = RunCriteria()) -> DataFrame:
    """Collapse each periodic run in a document to its first period.

    Returns ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and the collapsed ``text`` per row. A
    run has a ``start``, ``length`` and ``period`` in words, which are matched exactly and indexed
    from 0. Runs may overlap and are sorted by start, then period. A word is dropped, along with its
    preceding whitespace, if it falls after the first period of any run containing it; all other
    text is unchanged.

    A null or empty text yields no runs and an empty text. Duplicate rows are processed
    independently. There is no shuffle, and a task holds suffix trees for one text at a time.
    """

    def collapse_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].cast(pa.large_binary())
        words = hash_words(Ragged.of_bytes(texts))
        is_candidate = _may_have_runs(words, criteria)
        run_counts, dropped_counts = np.zeros((2, len(batch)), np.int64)
        run_arrays = [np.empty((0, len(_RUN_FIELDS)), np.int64)]
        collapsed_texts = []
        for row in np.flatnonzero(is_candidate):
            runs, dropped_counts[row], text = _collapse_text(
                texts[row].as_py(), criteria
            )
            run_counts[row] = len(runs)
            run_arrays.append(runs)
            collapsed_texts.append(text)

        run_structs = pa.StructArray.from_arrays(
            list(np.concatenate(run_arrays).T), _RUN_FIELDS
        )
        runs_per_doc = pa.LargeListArray.from_arrays(
            np.append(0, run_counts.cumsum()), run_structs
        )
        output_texts = pc.replace_with_mask(
            texts, is_candidate, pa.array(collapsed_texts, texts.type)
        )
        return (
            batch["doc_id"],
            words.lengths(),
            runs_per_doc,
            dropped_counts,
            output_texts.view(pa.large_string()),
        )

    return map_slices(select_texts(docs), collapse_batch, _SCHEMA)


def find_periodic_runs(symbols: list[int], criteria: RunCriteria) -> np.ndarray:
    """Return a (start, length, period) row for each run in a sequence of zero-based symbol ids."""
    forward = SuffixTree(symbols)
    backward = SuffixTree(symbols[::-1])
    roots = np.concatenate(
        [_longest_lyndon_words(forward.ranks), _longest_lyndon_words(-forward.ranks)],
        axis=1,
    )
    starts, ends = roots
    left_extensions = backward.extensions(len(symbols) - starts, len(symbols) - ends)
    periods = ends - starts
    lengths = left_extensions + periods + forward.extensions(starts, ends)
    meets_criteria = lengths >= np.maximum(
        criteria.min_words, criteria.min_repeats * periods
    )
    sorted_runs = np.unique(
        np.column_stack([starts - left_extensions, periods, lengths])[meets_criteria],
        axis=0,
    )
    return sorted_runs[:, [0, 2, 1]]


def _longest_lyndon_words(ranks: np.ndarray) -> np.ndarray:
    """Return starts and ends of the longest Lyndon words, which end at the next smaller suffix."""
    rank_list = ranks.tolist()
    ends = [0] * len(ranks)
    stack = []
    for position, rank in enumerate(rank_list):
        while stack and rank_list[stack[-1]] > rank:
            ends[stack.pop()] = position
        stack.append(position)
    spans = np.array([np.arange(len(ends)), ends])
    return spans[:, spans[1] > 0]


def _may_have_runs(words: Ragged, criteria: RunCriteria) -> np.ndarray:
    """Return a mask of the texts that need suffix trees. This prefilter has no false negatives.

    The first ``min_words / min_repeats`` words of a run recur in each of its first ``min_repeats``
    periods, so a text has no runs unless an n-gram of that length occurs at least that often.
    """
    ngrams = grams(words, math.ceil(criteria.min_words / criteria.min_repeats))
    row_bits = len(words).bit_length()
    lag = criteria.min_repeats - 1
    row_prefixes = ngrams.owners().astype(np.uint64) << (64 - row_bits)
    keys = np.sort(row_prefixes | (ngrams.values >> row_bits))
    is_candidate = np.zeros(len(words), bool)
    is_candidate[keys[lag:][keys[lag:] == keys[:-lag]] >> (64 - row_bits)] = True
    return is_candidate


def _collapse_text(text: bytes, criteria: RunCriteria) -> tuple[np.ndarray, int, bytes]:
    """Return the runs in a text, the number of words dropped, and the collapsed text."""
    separators_and_words = _WORD_SPLIT_PATTERN.split(text)
    vocabulary = {}
    symbols = [
        vocabulary.setdefault(word, len(vocabulary))
        for word in separators_and_words[1::2]
    ]
    runs = find_periodic_runs(symbols, criteria)
    keep_mask = np.ones(len(symbols) + 1, bool)
    for start, length, period in runs:
        keep_mask[start + period : start + length] = False
    return (
        runs,
        np.count_nonzero(~keep_mask),
        b"".join(compress(separators_and_words, keep_mask.repeat(2))),
    )
