"""Group near-duplicate documents with HyperMinHash.

1. Documents with identical shingle sets are linked immediately, and only one is processed further.
2. The registers are split into LSH bands. Documents that share a band form a bucket, keyed by its
   minimum id, the *hub*.
3. A small bucket is resolved in one task: pairs are filtered by estimated similarity and verified
   on their full shingle sets. In a large bucket, members are compared only with the hub.
4. Texts in large buckets are pruned if they have too many unique shingles to match any other text.
   This eliminates buckets whose members share only a common passage.
5. Members still outside their hub's component are compared with all other members, block by block.
   Bucket size is therefore not capped, yet n close duplicates cost only about n comparisons.

No step emits candidate pairs. A task reads at most two blocks and returns fewer links than it has
documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from daypanel.llm.batches import (
    Batches,
    to_binary_array,
    to_list_array,
    concat_bytes,
    map_batches,
    rebatch_by_bytes,
)
from daypanel.llm.expressions import select_id_and_text
from daypanel.llm.hyperminhash import (
    ShingleSets,
    choose_band_width,
    similarity_lower_bound,
)
from daypanel.operators.components import connected_components
from daypanel.operators.skew import join_lookup, salted_join
from daypanel.sources.storage import materialize

_SKETCH_SCHEMA = (
    "doc_id long, weight long, n_shingles long, identity binary, bands array<long>"
)

# Fixed overhead added to each document's text size, which bounds the number of documents per block.
_DOCUMENT_BYTES = 8192

# A shingle hash, the digest of a text containing it, and the fraction of that text's shingles it
# represents (0 if another text is known to contain it too).
_SHINGLE_SHARE_DTYPE = np.dtype([("shingle", "u8"), ("digest", "i8"), ("share", "f8")])
_BLOCKS_PER_SHARD = 8


@dataclass(frozen=True)
class _SimilaritySearch:
    shingle_words: int
    min_similarity: float
    block_bytes: int

    def sketch(self, batches: Batches) -> Batches:
        band_width = choose_band_width(self.min_similarity)
        for batch in rebatch_by_bytes(batches):
            shingle_sets = ShingleSets(batch["text"], self.shingle_words)
            bands = shingle_sets.bands(band_width).view(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "weight": pc.add(pc.binary_length(batch["text"]), _DOCUMENT_BYTES),
                    "n_shingles": shingle_sets.sizes,
                    "identity": to_binary_array(
                        shingle_sets.identities(), np.full(len(batch), 2)
                    ),
                    "bands": to_list_array(
                        bands.ravel(), np.full(len(batch), bands.shape[1])
                    ),
                }
            )

    def claim_shingles(self, batches: Batches, n_shards: int) -> Batches:
        """Deduplicate the shingles within each batch and partition them into shards by hash."""
        for batch in rebatch_by_bytes(batches):
            shingle_sets = ShingleSets(batch["text"], self.shingle_words)
            shingles, first_indices, counts = np.unique(
                shingle_sets.hashes, return_index=True, return_counts=True
            )
            text_indices = shingle_sets.owners[first_indices]
            digests = batch["digest"].to_numpy()[text_indices]
            shares = (counts == 1) / shingle_sets.sizes[text_indices]
            records = np.rec.fromarrays(
                [shingles, digests, shares], dtype=_SHINGLE_SHARE_DTYPE
            )
            shards, sizes = np.unique(
                (shingles >> 32) * n_shards >> 32, return_counts=True
            )
            blobs = to_binary_array(records, sizes)
            yield pa.record_batch({"shard": shards.view(np.int64), "claims": blobs})

    def without_loners(self, texts: DataFrame, weight: int) -> DataFrame:
        """Drop texts with too many unique shingles to reach ``min_similarity`` with any other."""
        n_shards = -(-weight // (_BLOCKS_PER_SHARD * self.block_bytes))
        keyed = texts.withColumn("digest", xxhash64("text"))
        shard_shingles = partial(self.claim_shingles, n_shards=n_shards)
        shards = map_batches(
            keyed, shard_shingles, "shard long, claims binary"
        ).groupBy("shard")
        shares = shards.applyInArrow(
            _compute_unique_shares, "digest long, share double"
        ).groupBy("digest")
        unique_shares = shares.agg(F.sum("share").alias("own"))
        unmatchable = unique_shares.filter(col("own") > 1 - self.min_similarity + 1e-9)
        return keyed.join(unmatchable, "digest", "anti").drop("digest")

    def link(self, tile: pa.Table) -> pa.Table:
        """Merge the components within a tile by comparing each left row with the right rows."""
        tile = tile.sort_by("is_right")
        shingle_sets = ShingleSets(tile["text"].combine_chunks(), self.shingle_words)
        is_right = tile["is_right"].to_numpy()
        old_labels = tile["component"].to_numpy()
        labels = old_labels.copy()
        min_estimate = similarity_lower_bound(self.min_similarity)
        for left in np.flatnonzero(tile["is_left"].to_numpy()):
            candidates = np.flatnonzero(is_right & (labels != labels[left]))
            candidates = candidates[candidates > left]
            if not len(candidates):
                continue
            estimates = shingle_sets.estimates(left, candidates)
            top_indices = np.argsort(-estimates)[
                : np.count_nonzero(estimates >= min_estimate)
            ]
            for right in candidates[top_indices]:
                low, high = sorted((labels[left], labels[right]))
                if (
                    low != high
                    and shingle_sets.jaccard(left, right) >= self.min_similarity
                ):
                    labels[labels == high] = low
        return pa.table(
            {
                "node": old_labels[labels != old_labels],
                "component": labels[labels != old_labels],
            }
        )

    def tiles(self, members: DataFrame) -> DataFrame:
        """Partition each bucket into tiles so that every probe is paired with every other member.

        Probes are hashed into the first blocks and other members into the rest. A tile pairs a probe
        block with itself or with a later block. A bucket that fits in one block is a single tile.
        """

        def count_blocks(condition: Column) -> Column:
            return ceil(
                F.sum(when(condition, col("weight")).otherwise(0)) / self.block_bytes
            )

        is_probe = col("is_probe")
        fits_one_block = F.sum("weight") <= self.block_bytes
        block_counts = members.groupBy("hub").agg(
            count_blocks(is_probe).alias("n_first"),
            when(fits_one_block, 0).otherwise(count_blocks(~is_probe)).alias("n_later"),
        )
        n_probe_blocks = col("n_first")
        n_other_blocks = col("n_later")
        id_hash = xxhash64("doc_id")
        block = when(is_probe | (n_other_blocks == 0), pmod(id_hash, n_probe_blocks))
        block = block.otherwise(n_probe_blocks + pmod(id_hash, n_other_blocks))
        n_partners = when(
            block < n_probe_blocks, n_probe_blocks + n_other_blocks
        ).otherwise(n_probe_blocks)
        return (
            salted_join(
                members, materialize(block_counts.filter(n_probe_blocks > 0)), ["hub"]
            )
            .withColumn("block", block)
            .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
            .selectExpr(
                "doc_id",
                "component",
                "hub",
                "least(block, partner) AS left_block",
                "greatest(block, partner) AS right_block",
                "block <= partner AS is_left",
                "block >= partner AS is_right",
            )
        )

    def links(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Return verified links between the components of probes and other bucket members."""

        def link_tile(tile: pa.Table) -> pa.Table:
            return self.link(tile)

        tiles = salted_join(materialize(self.tiles(members)), texts, ["doc_id"])
        grouped = tiles.groupBy("hub", "left_block", "right_block")
        return grouped.applyInArrow(link_tile, "node long, component long")


def _compute_unique_shares(shard: pa.Table) -> pa.Table:
    """Return the fraction of each text's shingles that are in this shard and in no other text."""
    records = concat_bytes(shard["claims"]).view(_SHINGLE_SHARE_DTYPE)
    _, first_indices, counts = np.unique(
        records["shingle"], return_index=True, return_counts=True
    )
    unique_records = records[first_indices[counts == 1]]
    digests, text_indices = np.unique(unique_records["digest"], return_inverse=True)
    return pa.table(
        {
            "digest": digests,
            "share": np.bincount(text_indices, unique_records["share"]).astype(float),
        }
    )


def _add_group_min_id(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by several documents; add their min id as ``output_col``."""
    id_ranges = df.groupBy(key).agg(
        F.min("doc_id").alias(output_col), F.max("doc_id").alias("last")
    )
    return salted_join(
        df, materialize(id_ranges.filter(f"{output_col} < last").drop("last")), [key]
    )


def _map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the ids in ``column`` with their component ids."""
    joined = salted_join(df, components.toDF(column, "least"), [column], "left")
    return joined.withColumn(column, coalesce("least", column)).select(*df.columns)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.75,
    block_bytes: int = 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_similarity``. ``component_id`` is the minimum id in the connected component, and that
    document is the one kept. Every link is verified on the full sets, and a pair exactly at the
    threshold is missed about once in a million. ``block_bytes`` bounds per-task memory.

    A null or wordless text has no shingles and no links, a text shorter than a shingle counts as one
    shingle, and long texts are not truncated. A row without an id is kept, with a null component.
    Rows with the same id are all returned but count as one document, which has the links of all its
    texts. Other columns are ignored, and empty input produces empty output.
    """
    search = _SimilaritySearch(shingle_words, min_similarity, block_bytes)
    doc_texts = select_id_and_text(docs)
    sketches = materialize(map_batches(doc_texts, search.sketch, _SKETCH_SCHEMA))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    exact_matches = _add_group_min_id(
        valid_sketches.select("doc_id", "identity"), "identity", "original"
    )
    exact_duplicates = materialize(exact_matches.filter("doc_id > original"))
    originals = join_lookup(
        valid_sketches,
        exact_duplicates.drop("original"),
        ["doc_id", "identity"],
        "anti",
    )
    banded = originals.select("doc_id", "weight", explode("bands").alias("band"))
    members = materialize(
        _add_group_min_id(banded, "band", "hub").drop("band").distinct()
    )
    candidate_texts = join_lookup(
        doc_texts, members.select("doc_id").distinct(), ["doc_id"], "semi"
    )
    texts = materialize(candidate_texts.distinct())

    members = members.withColumn("component", col("doc_id"))
    links = search.links(members.withColumn("is_probe", expr("doc_id = hub")), texts)
    components = connected_components(
        links.union(exact_duplicates.select("doc_id", "original"))
    )
    groups = sketches.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    groups = _map_to_components(groups, "component_id", components)

    bucket_sizes = members.groupBy("hub").agg(F.sum("weight").alias("weight"))
    large_buckets = materialize(
        bucket_sizes.filter(col("weight") > block_bytes).select("hub")
    )
    if not large_buckets.isEmpty():
        large_bucket_members = materialize(
            salted_join(members, large_buckets, ["hub"], "semi")
        )
        total_bytes = (
            large_bucket_members.select("doc_id", "weight")
            .distinct()
            .agg(F.sum("weight"))
            .first()[0]
        )
        texts = materialize(
            texts.join(large_bucket_members.select("doc_id"), "doc_id", "semi")
        )
        texts = materialize(search.without_loners(texts, total_bytes))
        large_bucket_members = materialize(
            large_bucket_members.join(texts.select("doc_id"), "doc_id", "semi")
        )
        for column in ("hub", "component"):
            large_bucket_members = materialize(
                _map_to_components(large_bucket_members, column, components).distinct()
            )
        links = search.links(
            large_bucket_members.withColumn("is_probe", expr("component != hub")), texts
        )
        groups = _map_to_components(
            materialize(groups), "component_id", connected_components(links)
        )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.75
) -> DataFrame:
    """Return the rows of ``docs`` kept by :func:`find_near_duplicate_groups`, with all columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, min_similarity)
    duplicate_ids = materialize(groups.filter(~col("kept")).select("doc_id"))
    keyed = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    return join_lookup(keyed, duplicate_ids, ["doc_id"], "anti").select("row.*")
