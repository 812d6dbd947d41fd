"""Detect short benchmark items inside long documents using only built-in Spark functions.

Matches are scored by *containment*: the fraction of an item's word shingles found in a document.
Jaccard similarity is unsuitable because it tends to 0 as the document grows. Following Zhu et al.,
"LSH Ensemble" (2016), the sets are partitioned by size, and each partition's MinHash parameters are
derived from its size bounds.

Signatures are bottom-k MinHash sketches: the k smallest hashes of a set. Each partition's k exceeds
the number of shingles that may be missing from a match of its largest item, so a matching document
must contain part of the item's signature and there are no false negatives. A document's signature
includes all its hashes up to the largest signature value of any partition it has enough shingles to
match, so the signature grows with the document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    log2,
    lower,
    sort_array,
    struct,
    when,
    xxhash64,
)

from daypanel.llm.expressions import (
    select_id_and_text,
    bind_once,
    split_words,
    text_or_empty,
    sliding_windows,
)
from daypanel.operators.skew import join_lookup
from daypanel.sources.storage import materialize

# Ignore case, punctuation and formatting, which often change when an item is pasted into a page.
_WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Require this many signature hits, so a single common phrase does not produce a candidate.
_MIN_GUARANTEED_HITS = 3


def _words() -> Column:
    return split_words(lower("text"), _WORD_SEPARATOR_PATTERN)


@dataclass(frozen=True)
class _ContainmentSearch:
    """Containment search parameters. Shingle sets also include n-grams of each of ``short_widths``."""

    shingle_words: int
    threshold: float
    short_widths: tuple[int, ...] = ()

    def _distinct(self, combine: Callable[..., Column]) -> Column:
        def build_ngrams(words: Column) -> Column:
            short_ngrams = (
                sliding_windows(words, width, combine) for width in self.short_widths
            )
            return concat(
                sliding_windows(words, self.shingle_words, combine, keep_short=True),
                *short_ngrams,
            )

        return array_distinct(bind_once(_words(), build_ngrams))

    def for_documents(self, benchmark: DataFrame) -> _ContainmentSearch:
        """Return a copy with ``short_widths`` set so items shorter than a shingle match in any text."""
        widths_df = benchmark.select(F.size(_words()).alias("width"))
        short_widths_df = widths_df.filter(
            col("width").between(1, self.shingle_words - 1)
        ).distinct()
        return replace(
            self,
            short_widths=tuple(sorted(row.width for row in short_widths_df.collect())),
        )

    def shingles(self) -> Column:
        return self._distinct(lambda *words: concat_ws(" ", *words))

    def hashes(self) -> Column:
        return self._distinct(xxhash64)

    def needed(self, size: Column) -> Column:
        """Return the minimum shingle overlap required to match an item with ``size`` shingles."""
        return ceil(size * self.threshold - 1e-9).cast("int")


def _compute_item_signatures(
    benchmark: DataFrame, search: _ContainmentSearch
) -> DataFrame:
    """Compute each benchmark item's signature. Partition p covers set sizes in (2^(p-1), 2^p]."""
    items_df = benchmark.select(
        col("item_id").cast("long"), text_or_empty().alias("text")
    )
    items_df = items_df.distinct().select(
        "item_id",
        xxhash64("item_id", "text").alias("item"),
        search.shingles().alias("shingles"),
        sort_array(search.hashes()).alias("hashes"),
    )
    size = F.size("shingles")
    partition = ceil(log2(size) - 1e-12).cast("int")
    max_size = F.pow(2, partition).cast("int")
    signature = F.slice(
        "hashes", 1, max_size - search.needed(max_size) + _MIN_GUARANTEED_HITS
    )
    return items_df.filter(size > 0).select(
        "item_id",
        "item",
        "shingles",
        partition.alias("partition"),
        search.needed(size).alias("needed"),
        signature.alias("signature"),
        (F.size(signature) - (size - search.needed(size))).alias("min_hits"),
    )


def _compute_document_signatures(
    texts_df: DataFrame, items_df: DataFrame, search: _ContainmentSearch
) -> DataFrame:
    """Return one row per document signature value. Collects bounds for at most 32 size partitions."""
    partitions_df = items_df.groupBy("partition").agg(
        F.min("needed"), F.max(array_max("signature"))
    )
    bounds = partitions_df.drop("partition").collect()

    def build_signature(hashes: Column) -> Column:
        cutoffs = (
            when(F.size(hashes) >= min_overlap, max_hash)
            for min_overlap, max_hash in bounds
        )
        max_cutoff = array_max(array(*cutoffs).cast("array<long>"))
        return bind_once(
            max_cutoff, lambda cutoff: F.filter(hashes, lambda value: value <= cutoff)
        )

    return texts_df.select(
        "digest", explode(bind_once(search.hashes(), build_signature)).alias("minhash")
    )


def _find_verified_matches(
    texts_df: DataFrame, benchmark: DataFrame, search: _ContainmentSearch
) -> DataFrame:
    """Return the verified ``matches`` for each distinct matching text, highest containment first."""
    items_df = materialize(_compute_item_signatures(benchmark, search))
    search = search.for_documents(benchmark)
    index_df = items_df.select(
        "item", "min_hits", explode("signature").alias("minhash")
    )
    candidates_df = materialize(
        join_lookup(
            _compute_document_signatures(texts_df, items_df, search),
            index_df,
            ["minhash"],
        )
        .groupBy("digest", "item", "min_hits")
        .count()
        .filter("count >= min_hits")
        .select("digest", "item")
    )

    candidate_docs_df = join_lookup(
        texts_df, candidates_df.select("digest"), ["digest"], "semi"
    )
    candidate_docs_df = candidate_docs_df.select("digest", "text").distinct()
    candidate_docs_df = candidate_docs_df.select(
        "digest", search.shingles().alias("held")
    )
    pairs_df = join_lookup(
        candidates_df, items_df.select("item", "item_id", "shingles"), ["item"]
    )
    containment = F.size(array_intersect("held", "shingles")) / F.size("shingles")
    match = bind_once(
        containment,
        lambda score: when(
            score >= search.threshold - 1e-12,
            struct(score.alias("containment"), "item_id"),
        ),
    )
    return materialize(
        candidate_docs_df.join(pairs_df, "digest")
        .groupBy("digest")
        .agg(sort_array(collect_list(match), asc=False).alias("matches"))
        .filter(F.size("matches") > 0)
    )


def _digest() -> Column:
    return xxhash64(text_or_empty()).alias("digest")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, matched ``item_ids`` and ``containments`` for each row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are lowercased runs of letters
    and digits. A document is contaminated if it contains at least ``min_containment`` of an item's
    distinct shingles, verified on the shingles rather than their hashes. Matches are sorted by
    containment, then by item id, both descending.

    An item with fewer words than a shingle is treated as one shingle and matches wherever its words
    appear consecutively. Null texts and texts with no words never match, in either table. Ids may
    be null or duplicated: each document row gets the result for its text, and duplicate item rows
    count once. Texts are not truncated, other columns are ignored, and either table may be empty.
    """
    texts_df = select_id_and_text(docs).select("*", _digest())
    matches_df = _find_verified_matches(
        texts_df, benchmark, _ContainmentSearch(shingle_words, min_containment)
    )
    matches = col("matches")
    return join_lookup(texts_df.drop("text"), matches_df, ["digest"], "left").select(
        "doc_id",
        matches.isNotNull().alias("contaminated"),
        coalesce(matches.item_id, array()).alias("item_ids"),
        coalesce(matches.containment, array()).alias("containments"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_containment: float = 0.75,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags, preserving all columns."""
    texts_df = select_id_and_text(docs).select("*", _digest())
    matches_df = _find_verified_matches(
        texts_df, benchmark, _ContainmentSearch(shingle_words, min_containment)
    )
    keyed_df = docs.select(_digest(), struct("*").alias("row"))
    return join_lookup(
        keyed_df, matches_df.select("digest"), ["digest"], "anti"
    ).select("row.*")
