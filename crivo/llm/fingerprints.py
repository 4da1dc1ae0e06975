"""Fingerprints that keep every shingle hash below a fixed fraction of the range of hashes.

After Broder, "On the Resemblance and Containment of Documents" (1997), and Irber et al.,
"Lightweight Compositional Analysis of Metagenomes with FracMinHash and Minimum Metagenome Covers"
(2022). Whether a shingle is kept depends on that shingle alone. So a sketch grows with its text,
the sketch of a union is the union of the sketches, and a paragraph can be looked for in a book or
in a whole corpus, where a sketch of fixed size would hold nothing of it.

A sketch is an ascending array of longs. Everything here is built-in expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from crivo.llm.corpus import WORD, evaluate_once, select_texts
from crivo.operators.salting import salted_join
from crivo.scratch import Workspace

_MAX_HASH = 2**63 - 1
_HEX_DIGITS = 16


@dataclass(frozen=True)
class SketchConfig:
    """One in ``scale`` of the distinct runs of ``shingle_words`` lower-case words is sampled.

    A text too short to have a sampled shingle keeps its least hash instead, so that short texts
    can still be told apart. Only a text without words has an empty sketch.
    """

    scale: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if min(self.scale, self.shingle_words) < 1:
            raise ValueError(
                f"the scale and the words of a shingle must be positive: {self}"
            )

    @property
    def threshold(self) -> int:
        """The largest hash that is sampled."""
        return _MAX_HASH // self.scale

    def sketch(self, text: Column) -> Column:
        """Of a whole text. One with fewer words than a shingle is a shingle; null is empty."""

        def hashes(words: Column) -> Column:
            def shingle_at(start: Column) -> Column:
                shingle = (
                    get(words, start + step) for step in range(self.shingle_words)
                )
                return shiftrightunsigned(xxhash64(*shingle), 1)

            last = greatest(size(words) - self.shingle_words, lit(0))
            found = transform(sequence(lit(0), last), shingle_at)
            return when(size(words) > 0, found).otherwise(array())

        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD), 0)
        return self.merge(evaluate_once(words, hashes))

    def merge(self, *sketches: Column) -> Column:
        """The sketch of all shingles behind some sketches of this scale or of a finer one."""

        def thinned(hashes: Column) -> Column:
            def up_to(largest: Column) -> Column:
                return F.filter(hashes, lambda value: value <= largest)

            return evaluate_once(
                greatest(array_min(hashes), lit(self.threshold)), up_to
            )

        return sort_array(array_distinct(evaluate_once(concat(*sketches), thinned)))

    def sampled(self, sketch: Column) -> Column:
        """The hashes that any other text with the same shingles has kept too."""
        return F.filter(sketch, lambda value: value <= self.threshold)

    def containment(self, part: Column, whole: Column) -> Column:
        """An unbiased estimate of the share of one text's shingles that another has too.

        It is null if ``part`` has no sampled shingle to go by.
        """
        return evaluate_once(
            self.sampled(part),
            lambda own: try_divide(_intersection_size(own, whole), size(own)),
        )


def estimate_jaccard(one: Column, other: Column) -> Column:
    """An estimate of two texts' Jaccard similarity; 1 for equal sketches, even empty ones."""
    sizes = size(one) + size(other)
    share = evaluate_once(
        _intersection_size(one, other),
        lambda shared: try_divide(shared, sizes - shared),
    )
    return coalesce(share, lit(1.0))


def to_fingerprint(sketch: Column) -> Column:
    """A sketch as text, with sixteen hexadecimal digits for each hash."""
    return array_join(
        transform(sketch, lambda one: lpad(F.hex(one), _HEX_DIGITS, "0")), ""
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """The sketch that ``to_fingerprint`` wrote."""
    hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hashes, lambda digits: conv(digits, 16, 10).cast("long"))


def sketch_documents(
    docs: DataFrame, sketching: SketchConfig = SketchConfig()
) -> DataFrame:
    """``doc_id`` and ``sketch`` of every row, repeated ones too, without a shuffle."""
    return select_texts(docs).select(
        "doc_id", sketching.sketch(col("text")).alias("sketch")
    )


def compare_versions(
    docs: DataFrame,
    versions: Sequence[str],
    sketching: SketchConfig = SketchConfig(),
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Set each ``text`` against the texts in some other columns of its row, such as revisions.

    Per row, repeated ones too: ``doc_id``, ``fingerprint`` and, under the name of each version, a
    struct of its ``fingerprint``, its ``resemblance`` to the text, and as ``retained`` the
    containment of the text in it; then the columns to ``keep``. A null version is an empty one.
    Nothing is shuffled.
    """
    own = col("text")

    def comparison(other: Column) -> Column:
        return struct(
            to_fingerprint(other).alias("fingerprint"),
            estimate_jaccard(own, other).alias("resemblance"),
            sketching.containment(own, other).alias("retained"),
        )

    sketches = {name: sketching.sketch(col(name)) for name in ("text", *versions)}
    sketched = select_texts(docs, *versions, *keep).withColumns(sketches)
    compared = sketched.withColumns({name: comparison(col(name)) for name in versions})
    return compared.withColumn("text", to_fingerprint(own)).withColumnRenamed(
        "text", "fingerprint"
    )


def merge_sketches(
    sketches: DataFrame, sketching: SketchConfig = SketchConfig()
) -> DataFrame:
    """The sketch of a whole collection, with a row for each ``hash``, as no row could hold it.

    The union of two such tables, made distinct, is that of both collections.
    """
    return sketches.select(
        explode(sketching.sampled(col("sketch"))).alias("hash")
    ).distinct()


def containment_in_collection(
    sketches: DataFrame, collection: DataFrame, sketching: SketchConfig = SketchConfig()
) -> DataFrame:
    """How much of each sketched document a ``merge_collection`` holds, such as an earlier crawl.

    Per ``doc_id``: ``n_sampled`` hashes, the ``n_found`` among them, and their share as
    ``containment``, which is null without any. Rows that share an id count as one document. A
    passage that many documents quote is spread over many tasks.
    """
    with Workspace() as work:
        exploded = explode_outer(sketching.sampled(col("sketch"))).alias("hash")
        hashes = work.stage(sketches.select("doc_id", exploded).distinct())
        sizes = hashes.groupBy("hash").agg(count("*").alias("n_rows"))
        known = collection.select("hash", lit(True).alias("found"))
        joined = salted_join(
            hashes, known, ["hash"], "doc_id", "left", work.stage(sizes)
        )
        counts = count("hash").alias("n_sampled"), count("found").alias("n_found")
        share = try_divide("n_found", "n_sampled")
        return work.keep(
            joined.groupBy("doc_id").agg(*counts).withColumn("containment", share)
        )


def _intersection_size(one: Column, other: Column) -> Column:
    return size(array_intersect(one, other))
