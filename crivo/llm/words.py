"""Vectorised 64-bit hashing of the words and word n-grams in a batch of texts."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from crivo.llm.batches import Ragged

# Sentinel hashes for the start-of-text and end-of-text tokens.
START_HASH = 0
END_HASH = 0x5851F42D4C957F2D
# Number of bits to rotate an n-gram hash left before XORing in the next word.
ROTATION_BITS = 13

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of the 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ~between(data, "\t", "\r")


def find_runs(texts: Ragged, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each true run in ``mask``, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[texts.offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_runs(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Hash each run in full, in 8-byte chunks, and group the hashes by text."""
    padded = np.concatenate([texts.values, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(texts.values) + 1, "<u8", padded, strides=(1,))

    def hash_chunk(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - offset
        content_hash = splitmix64(
            uint64_view[offset] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return splitmix64(content_hash + remaining.view(np.uint64))

    hashes = hash_chunk(starts, ends)
    long_runs = np.flatnonzero(ends - starts > 8)
    tail_counts = (ends[long_runs] - starts[long_runs] - 1) // 8
    tails = Ragged.of_lengths(np.repeat(long_runs, tail_counts), tail_counts)
    hashes[long_runs] += tails.sums(
        hash_chunk(starts[tails.values] + 8 * tails.places() + 8, ends[tails.values])
    )
    return Ragged(hashes, np.searchsorted(starts, texts.offsets))


def hash_words(texts: Ragged) -> Ragged:
    """Split each text on ASCII whitespace and hash the words."""
    return hash_runs(texts, *find_runs(texts, is_non_whitespace(texts.values)))


def hash_lowercase_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text after ASCII lowercasing."""
    return hash_words(Ragged.of_bytes(pc.ascii_lower(texts)))


def tokens_of(texts: pa.Array) -> Ragged:
    """Tokenise for a word-level language model: lowercase word hashes followed by ``END_HASH``."""
    words = hash_lowercase_words(texts)
    return Ragged.of_lengths(
        np.insert(words.values, words.offsets[1:], END_HASH), words.lengths() + 1
    )


def lag_values(hashes: Ragged) -> Ragged:
    """Shift each row right by one position, filling the first with ``START_HASH``."""
    shifted = np.empty(len(hashes.values) + 1, np.uint64)
    shifted[1:] = hashes.values
    shifted[hashes.offsets] = START_HASH
    return Ragged(shifted[:-1], hashes.offsets)


def grams(words: Ragged, size: int) -> Ragged:
    """Hash the n-gram of ``size`` words ending at each word, truncated at the start of a text."""
    hashes = words
    for _ in range(size - 1):
        previous = lag_values(hashes).values
        rotated = (previous << ROTATION_BITS) | (previous >> (64 - ROTATION_BITS))
        hashes = Ragged(rotated ^ words.values, words.offsets)
    return hashes


def duplicate_mask(hashes: Ragged, with_first: bool = False) -> np.ndarray:
    """Mark duplicate hashes within each row, including first occurrences if ``with_first``."""
    salts = np.repeat(splitmix64(np.arange(len(hashes))), hashes.lengths())
    return pd.Index(hashes.values + salts).duplicated(False if with_first else "first")


def distinct_shingles(words: Ragged, size: int) -> Ragged:
    """Return each text's distinct ``size``-word shingles. A shorter non-empty text yields one."""
    is_complete = words.places() >= np.repeat(
        np.minimum(words.lengths(), size) - 1, words.lengths()
    )
    shingles = grams(words, size).where(is_complete)
    return shingles.where(~duplicate_mask(shingles))
