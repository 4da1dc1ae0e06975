"""Pack tokenized documents into training sequences with first-fit decreasing bin packing.

Documents are hash-partitioned into groups of bounded size, and each group is packed independently.
A document is split only if it exceeds the sequence length, so short texts keep their full context.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from crivo.llm.batches import (
    Columns,
    Ragged,
    arrow_schema,
    to_arrow_table,
    map_partitions,
)
from crivo.llm.corpus import select_texts
from crivo.llm.subwords import SubwordTokenizer
from crivo.llm.words import splitmix64

ID_TYPE = np.dtype("<u4")
PIECES_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""


class TournamentTree:
    """A binary tree over bins, where each node stores the maximum free space in its subtree."""

    def __init__(self, num_bins: int, capacity: int) -> None:
        self._capacity = capacity
        self._first_leaf = 1 << max(num_bins - 1, 0).bit_length()
        self._room = [capacity] * (2 * self._first_leaf)

    def place(self, size: int) -> tuple[int, int]:
        """Insert an item into the first bin that fits it and return the bin index and offset."""
        free_space, node = self._room, 1
        while node < self._first_leaf:
            node = 2 * node + (free_space[2 * node] < size)
        placement = node - self._first_leaf, self._capacity - free_space[node]
        free_space[node] -= size
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
        return placement


def first_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Items of equal size are placed in input order."""
    tree = TournamentTree(len(sizes), capacity)
    order = np.argsort(-sizes, kind="stable")
    placements = np.empty((len(sizes), 2), np.int64)
    placements[order] = np.reshape(
        [tree.place(size) for size in sizes[order].tolist()], (-1, 2)
    )
    return placements[:, 0], placements[:, 1]


def pack_documents(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    sequence_length: int = 1024,
    end_id: int = 0,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one ``PIECES_SCHEMA`` row per document piece.

    A document is encoded as its subword ids followed by ``end_id``, ``doc_tokens`` in total. A
    piece holds ``length`` tokens beginning at ``start``, stored as little-endian 32-bit ``ids``,
    and is placed at ``offset`` in its sequence. Sequence ids are unique but not consecutive. Groups
    average ``group_bytes`` of text; larger groups pack more tightly but need more memory.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are packed separately, and
    ties between pieces of equal length are broken by a seeded hash.
    """
    texts = select_texts(docs)
    # A fixed per-row overhead bounds the row count of a group when texts are very short.
    total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
    num_groups = max(math.ceil(total_bytes / group_bytes), 1)
    dtype = tokenizer.dtype
    output_schema = arrow_schema(PIECES_SCHEMA)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hash_counts: Counter[int] = Counter()
        for batch, ids in tokenizer.encode(batches):
            terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id)
            hashes = _rehash_duplicates(batch["draw"].to_numpy(), hash_counts)
            yield batch["doc_id"], hashes, Ragged.of_lengths(
                terminated_ids, ids.lengths() + 1
            ).to_bytes()

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        ids = Ragged.of_bytes(group["ids"].combine_chunks(), dtype)
        piece_counts = -(-ids.lengths() // sequence_length)
        pieces = Ragged.of_lengths(
            np.repeat(group["doc_id"].to_numpy(), piece_counts), piece_counts
        )
        starts = pieces.places() * sequence_length
        doc_tokens = np.repeat(ids.lengths(), piece_counts)
        lengths = np.minimum(doc_tokens - starts, sequence_length)
        bins, offsets = first_fit_decreasing(lengths, sequence_length)
        sequence_ids = bins * num_groups + group["group"][0].as_py()
        token_bytes = Ragged.of_lengths(ids.values.astype(ID_TYPE), lengths).to_bytes()
        columns = (
            pieces.values,
            starts,
            lengths,
            doc_tokens,
            sequence_ids,
            offsets,
            token_bytes,
        )
        return to_arrow_table(columns, output_schema)

    hashed = texts.withColumn("draw", xxhash64("doc_id", "text", lit(seed)))
    encoded = map_partitions(hashed, tokenize, "doc_id long, draw long, ids binary")
    grouped = encoded.withColumn("group", pmod("draw", lit(num_groups))).groupBy(
        "group"
    )
    return grouped.applyInArrow(pack_group, PIECES_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return ``n_tokens``, padded ``ids`` and piece ``offsets`` for each ``sequence_id``.

    A trainer needs the offsets to mask attention across document boundaries.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padding = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = rpad(concatenated, sequence_length * ID_TYPE.itemsize, padding)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", "n_tokens", padded.alias("ids"), offsets)


def _rehash_duplicates(hashes: np.ndarray, hash_counts: Counter[int]) -> np.ndarray:
    """Give each duplicate row a distinct hash, so copies of a text rarely share a sequence."""
    occurrence_indices = np.empty(len(hashes), np.int64)
    for row, row_hash in enumerate(hashes.tolist()):
        occurrence_indices[row] = hash_counts[row_hash]
        hash_counts[row_hash] += 1
    return splitmix64(hashes + occurrence_indices).view(np.int64)
