"""Text statistics used by quality rules, computed lazily for each batch."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from crivo.llm import words
from crivo.llm.batches import Ragged
from crivo.llm.corpus import SYMBOLS

WINDOW_WORDS = 5

Measure = np.ndarray | Ragged


class Measures:
    """Computes and caches the ``MEASURES`` of a batch of texts, looked up by name."""

    def __init__(
        self, texts: pa.Array, cache: dict[str, Measure] | None = None
    ) -> None:
        self._texts = texts
        self._known = cache or {}
        self.content = Ragged.of_bytes(texts)

    def __len__(self) -> int:
        return len(self._texts)

    def __getitem__(self, name: str) -> Measure:
        if name not in self._known:
            self._known[name] = MEASURES[name](self)
        return self._known[name]

    def only(self, mask: np.ndarray) -> "Measures":
        """Return the measures of the texts selected by ``mask``, preserving cached values."""

        def apply_mask(measure: Measure) -> Measure:
            if isinstance(measure, np.ndarray):
                return measure[mask]
            lengths = measure.lengths()
            return Ragged.of_lengths(
                measure.values[np.repeat(mask, lengths)], lengths[mask]
            )

        cache = {name: apply_mask(measure) for name, measure in self._known.items()}
        return Measures(self._texts.filter(mask), cache)

    def count_bytes(self, predicate: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return self.content.sums(predicate(self.content.values))


def _starts_word_character(data: np.ndarray) -> np.ndarray:
    """Flag non-whitespace bytes, excluding UTF-8 continuation bytes (10xxxxxx)."""
    return words.is_non_whitespace(data) & (data & 0xC0 != 0x80)


def _is_symbol(data: np.ndarray) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for symbol in SYMBOLS.encode():
        mask |= data == symbol
    return mask


def _hash_lines(measures: Measures) -> Ragged:
    """Hash each non-blank line."""
    texts = measures.content
    starts, ends = words.find_runs(texts, texts.values != ord("\n"))
    has_word = np.logical_or.reduceat(words.is_non_whitespace(texts.values), starts)
    return words.hash_runs(texts, starts[has_word], ends[has_word])


def _count_repeated_words(measures: Measures) -> np.ndarray:
    """Count the words covered by an n-gram of ``WINDOW_WORDS`` words that repeats in the text."""
    word_hashes = measures["words"]
    is_ngram_end = word_hashes.places() >= WINDOW_WORDS - 1
    ngrams = words.grams(word_hashes, WINDOW_WORDS).where(is_ngram_end)
    duplicate_ends = np.flatnonzero(is_ngram_end)[
        words.duplicate_mask(ngrams, with_first=True)
    ]
    is_covered = np.zeros(len(word_hashes.values), bool)
    for offset in range(WINDOW_WORDS):
        is_covered[duplicate_ends - offset] = True
    return word_hashes.sums(is_covered)


def _count_consecutive_repeats(measures: Measures) -> np.ndarray:
    """Count the words that equal the preceding word."""
    word_hashes = measures["words"]
    return word_hashes.sums(word_hashes.values == words.lag_values(word_hashes).values)


MEASURES: dict[str, Callable[[Measures], Measure]] = {
    "words": lambda m: words.hash_words(m.content),
    "lines": _hash_lines,
    "n_words": lambda m: m["words"].lengths(),
    "n_lines": lambda m: m["lines"].lengths(),
    "n_dup_lines": lambda m: m["lines"].sums(words.duplicate_mask(m["lines"])),
    "n_repeat_words": _count_repeated_words,
    "n_stutters": _count_consecutive_repeats,
    "word_chars": lambda m: m.count_bytes(_starts_word_character),
    "n_symbols": lambda m: m.count_bytes(_is_symbol),
    "n_capitals": lambda m: m.count_bytes(lambda data: words.between(data, "A", "Z")),
    "n_digits": lambda m: m.count_bytes(lambda data: words.between(data, "0", "9")),
}
