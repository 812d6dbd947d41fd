"""Deduplicate runs of lines by winnowing, using only built-in Spark functions.

A *run* is a sequence of consecutive non-blank lines long enough not to repeat by chance. For the
shortest run starting at each line, only the minimum line hash is kept as a fingerprint
(Schleimer et al., "Winnowing", 2003). The selection depends only on the run's content, so two
copies of a run are guaranteed to share a fingerprint. Positions with a shared fingerprint are
extended in both directions, and each extension is compared only with its earliest occurrence, so
the cost is linear rather than quadratic in the number of documents that share a line.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from daypanel.llm.expressions import (
    WHITESPACE_PATTERN,
    WHITESPACE_CHARS,
    select_id_and_text,
    index_range,
    bind_once,
)
from daypanel.operators.skew import join_lookup, salted_join
from daypanel.sources.storage import materialize


@dataclass(frozen=True)
class _RunThreshold:
    """The minimum size of a run: either ``min_lines`` lines or ``min_words`` words."""

    min_lines: int
    min_words: int

    @property
    def reach(self) -> int:
        """Lines to extend a match by. At least 1, as a run needs two lines to span blank lines."""
        return max(self.min_lines, 2) - 1

    def is_run(self, lines: Sequence[Column]) -> Column:
        """Check whether consecutive lines form a run. Out-of-bounds lines are null."""
        in_bounds = lines[0].isNotNull() & lines[-1].isNotNull()
        if len(lines) >= self.min_lines:
            return in_bounds
        return in_bounds & (sum(line.n_words for line in lines) >= self.min_words)


def _hash_lines(threshold: _RunThreshold) -> Column:
    """Hash the non-blank lines. Two independent hashes avoid false matches in a large corpus."""

    def hash_line(line: Column, index: Column) -> Column:
        return struct(
            xxhash64(line.content).alias("key"),
            index.alias("at"),
            xxhash64(lit("second"), line.content).alias("check"),
            size(split(line.content, WHITESPACE_PATTERN, threshold.min_words)).alias(
                "n_words"
            ),
            line.number.alias("number"),
        )

    def trim_line(line: Column, line_number: Column) -> Column:
        return struct(
            btrim(line, lit(WHITESPACE_CHARS)).alias("content"),
            line_number.alias("number"),
        )

    numbered_lines = transform(split("text", "\n"), trim_line)
    return transform(
        F.filter(numbered_lines, lambda line: line.content != ""), hash_line
    )


def _winnow(hashed: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return one row per selected line, with the context lines a run could span in ``around``."""
    reach = threshold.reach

    def find_min_hash_index(_: Column, start: Column) -> Column:
        lookahead = [
            get("lines", start + offset) for offset in range(threshold.min_lines)
        ]
        windows = [lookahead[: last + 1] for last in range(threshold.min_lines)]
        return coalesce(
            *(when(threshold.is_run(w), array_min(array(*w)).at) for w in windows)
        )

    def build_anchor(index: Column) -> Column:
        lines = (get("lines", index + offset) for offset in range(-reach, reach + 1))
        context = array(*(line.dropFields("key", "at") for line in lines))
        return struct(
            get("lines", index).key.alias("fingerprint"), context.alias("around")
        )

    anchor_indices = array_distinct(
        array_compact(transform("lines", find_min_hash_index))
    )
    return hashed.select(
        "doc_id", "digest", inline(transform(anchor_indices, build_anchor))
    )


def _extend_anchors(anchors: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """List each run of up to ``reach`` + 1 lines through an anchor. Longer matches are their unions."""
    reach = threshold.reach
    extensions = []
    for first in range(reach + 1):
        for last in range(reach, first + reach + 1):
            lines = [col("around")[index] for index in range(first, last + 1)]
            run = struct(
                xxhash64(*(line.check for line in lines)).alias("run"),
                lines[0].number.alias("first_line"),
                lines[-1].number.alias("last_line"),
            )
            extensions.append(when(threshold.is_run(lines), run))
    runs = inline(array_compact(array(*extensions)))
    return anchors.select("doc_id", "digest", "fingerprint", runs)


def _find_duplicate_lines(docs: DataFrame, threshold: _RunThreshold) -> DataFrame:
    """Return the sorted numbers of the lines that duplicate an earlier run, per affected text."""
    docs_with_id = select_id_and_text(docs).filter(col("doc_id").isNotNull())
    hashed = docs_with_id.select(
        "doc_id",
        xxhash64("text").alias("digest"),
        _hash_lines(threshold).alias("lines"),
    )
    anchors = _winnow(materialize(hashed), threshold)
    shared_fingerprints = materialize(
        anchors.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    # Both sides of these joins grow with the corpus, so neither should ever be broadcast.
    matched = salted_join(
        anchors, shared_fingerprints.hint("merge"), ["fingerprint"], "semi"
    )
    runs = materialize(_extend_anchors(matched, threshold))

    join_keys = ["fingerprint", "run"]
    position = struct("doc_id", "digest", "first_line")
    earliest = materialize(
        runs.groupBy(*join_keys).agg(F.min(position).alias("earliest"))
    )
    return materialize(
        salted_join(runs, earliest.hint("merge"), join_keys)
        .filter(position > col("earliest"))
        .select(
            "doc_id",
            "digest",
            explode(sequence("first_line", "last_line")).alias("line"),
        )
        .groupBy("doc_id", "digest")
        .agg(sort_array(collect_set("line")).alias("removed"))
    )


def _to_spans(line_numbers: Column) -> Column:
    """Collapse sorted line numbers into contiguous (``first_line``, ``last_line``) ranges."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            line_numbers, lambda n, i: ~get(line_numbers, i + step).eqNullSafe(n + step)
        )

    return arrays_zip(
        find_boundaries(-1).alias("first_line"), find_boundaries(1).alias("last_line")
    )


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove from ``docs`` every run of lines that also occurs earlier in the corpus.

    A run has at least ``min_lines`` non-blank lines, or fewer with at least ``min_words`` words.
    Lines are trimmed before comparison, and blank lines inside a run are removed with it. Earlier
    means a lower ``doc_id``, or a lower line number in the same text. Every row is returned with all
    its columns, plus ``n_removed_lines`` and ``removed_runs`` (zero-based line ranges), which
    overwrite existing columns of the same name.

    Null and empty texts are unchanged. Rows without an id are unchanged and excluded from matching.
    Duplicate rows count as one document and get the same result. Different texts with the same id
    are ordered by hash. Runtime is linear in text length. Empty input produces empty output.
    """
    keyed = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("digest"),
        struct("*").alias("row"),
    )
    duplicate_lines = _find_duplicate_lines(docs, _RunThreshold(min_lines, min_words))
    joined = join_lookup(keyed, duplicate_lines, ["doc_id", "digest"], "left")

    def rebuild_text(lines: Column) -> Column:
        kept_indices = array_except(index_range(size(lines)), "removed")
        return array_join(
            transform(kept_indices, lambda index: get(lines, index)), "\n"
        )

    removed = coalesce("removed", array())
    cleaned = bind_once(split("row.text", "\n"), rebuild_text)
    text = when(col("removed").isNull(), col("row.text")).otherwise(cleaned)
    row = (
        col("row")
        .withField("text", text)
        .withField("n_removed_lines", size(removed).cast("long"))
        .withField("removed_runs", _to_spans(removed))
    )
    return joined.select(row.alias("row")).select("row.*")
