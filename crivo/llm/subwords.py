"""Subword tokenization using a byte-level BPE file from the ``tokenizers`` library.

Token ids match that library's. Merges are applied by ``tiktoken``, which produces the same ids for
such a vocabulary in a fraction of the time, and each task caches the ids of the words it has seen.
"""

import json
import os
import re
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from crivo.errors import SetupError
from crivo.llm.batches import Ragged, slice_batches
from crivo.llm.words import between

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAX_CACHED_WORDS = 200_000
# Delimits words tokenized in one call. No word contains it, as texts are split between its bytes.
_SEPARATOR = "a\x00"
# The byte-level BPE pre-tokenization regex. Whitespace is matched in bounded chunks, because
# matching a million spaces at once would overflow the regex engine's stack.
_PRETOKENIZE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?>\s{1,4096}(?!\S))+|\s+"


@dataclass(frozen=True)
class SubwordTokenizer:
    """A tokenizer that is serialized with each task, so executors need no access to its file.

    An occurrence of an ``added`` token, such as ``<|endoftext|>``, is encoded as that token's id.
    """

    ranks: dict[bytes, int]
    added: dict[str, int]
    size: int

    @property
    def dtype(self) -> np.dtype:
        """The smallest dtype that can hold every token id."""
        return np.min_scalar_type(self.size)

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield slices of the batches, each with the token ids of its ``text`` column."""
        encoder = None
        for batch in slice_batches(batches):
            encoder = encoder or _CachedWordEncoder(self)
            words, word_offsets = _split_into_words(batch["text"], self.added)
            ids = encoder.ids_of(words)
            yield batch, Ragged(ids.values, ids.offsets[word_offsets])


def load_tokenizer(
    path: str | None = None, match_added: bool = True
) -> SubwordTokenizer:
    """Load a tokenizer from ``path``, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    If ``match_added`` is false, added tokens are encoded as ordinary text, so that a document
    cannot inject a boundary token.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise SetupError(
            f"name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    path = path or f"{os.environ[TOKENIZER_DIR_ENV_VAR]}/{DEFAULT_TOKENIZER_FILE}"
    config = json.loads(Path(path).read_text("utf-8"))
    pre_tokenizer = config["pre_tokenizer"] or {}
    vocabulary = config["model"]["vocab"]
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    if config["normalizer"] or not required_settings.items() <= pre_tokenizer.items():
        raise SetupError(f"{path} is not a plain byte-level BPE tokenizer")

    # The file stores visible bytes as Latin-1 characters and the rest as code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 256))
    added = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocabulary.items()
        if token not in added
    }
    return SubwordTokenizer(
        ranks, added if match_added else {}, max(*ranks.values(), *added.values()) + 1
    )


def _split_into_words(
    column: pa.Array, added_tokens: Collection[str]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts around added tokens and at boundaries that ``_PRETOKENIZE_PATTERN`` never spans.

    These boundaries are before a space adjacent to visible ASCII, and between an ASCII letter and
    a following ASCII non-letter.
    """
    texts = Ragged.of_bytes(column)
    data = texts.values
    spans = list(_find_token_spans(added_tokens, texts))
    is_visible = np.pad(between(data, "!", "~"), 1)
    for start, end in spans:
        is_visible[start + 1 : end + 1] = False
    is_boundary = np.append(
        (data == ord(" ")) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_letter = between(data, "a", "z") | between(data, "A", "Z")
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    for start, end in spans:
        is_boundary[start + 1 : end], is_boundary[[start, end]] = False, True
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = Ragged(texts.values, boundaries).to_bytes().view(pa.large_string())
    return words, np.searchsorted(boundaries, texts.offsets)


def _find_token_spans(
    tokens: Collection[str], texts: Ragged
) -> Iterator[tuple[int, int]]:
    """Yield the byte spans of ``tokens`` in the texts, preferring the longest match."""
    encoded_tokens = sorted(map(str.encode, tokens), key=len)
    content = texts.values.tobytes()
    if any(token in content for token in encoded_tokens):
        pattern = re.compile(b"|".join(map(re.escape, reversed(encoded_tokens))))
        for start, end in pairwise(texts.offsets):
            yield from (match.span() for match in pattern.finditer(content, start, end))


class _CachedWordEncoder:
    """Caches the token ids of distinct words, which avoids most of the work on natural text."""

    def __init__(self, tokenizer: SubwordTokenizer) -> None:
        self._separator_id = tokenizer.size
        self._dtype = tokenizer.dtype
        self._encoding = tiktoken.Encoding(
            "subwords",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=tokenizer.ranks,
            special_tokens={**tokenizer.added, _SEPARATOR: self._separator_id},
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.from_numpy_dtype(tokenizer.dtype)))

    def ids_of(self, words: pa.Array) -> Ragged:
        n_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._tokenize(dict_array.dictionary[n_cached:])]
        )
        self._words, self._ids = (
            dict_array.dictionary[:_MAX_CACHED_WORDS],
            ids[:_MAX_CACHED_WORDS],
        )
        return Ragged.of_lists(ids.take(dict_array.indices[n_cached:]))

    def _tokenize(self, words: pa.Array) -> pa.Array:
        joined = _SEPARATOR.join([*words.to_numpy(zero_copy_only=False), ""])
        ids = self._encoding.encode_to_numpy(joined, allowed_special="all")
        is_separator = ids == self._separator_id
        offsets = np.append(0, np.flatnonzero(is_separator) - np.arange(len(words)))
        return pa.LargeListArray.from_arrays(
            offsets, ids[~is_separator].astype(self._dtype)
        )
