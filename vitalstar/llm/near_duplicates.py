"""Near-duplicate document clustering using MinHash LSH and star-shaped candidate edges.

1. Compute a shingle-set digest and one LSH bucket per band for each text. Documents with identical
   sets are linked immediately and deduplicated to one representative for the later steps.
2. Pick each bucket's centre: the member with the most bucket collisions. Each document is compared
   only with its highest-ranked centre, so a cluster of n duplicates costs n comparisons.
3. Buckets that are not yet connected may contain edges that bypass the centre. Prune members with
   too many unique shingles to match anything, and split the rest into chunks of bounded size. In
   each chunk pair that could contain such an edge, compare every document in turn with those it is
   not yet connected to.
4. Take the connected components of the verified edges as the clusters.

Two documents that share a bucket and meet the threshold therefore always end up in one cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from vitalstar.llm.arrays import (
    blocks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from vitalstar.llm.corpus import (
    semi_join_documents,
    broadcast_if_small,
    store,
    prepare_texts,
)
from vitalstar.llm.minhash import compute_lsh_buckets, build_shingle_sets
from vitalstar.operators.components import connected_components

_TEXTS_PER_SKETCH_STEP = 4096
# Fixed cost added to each document's shingle count, to bound the number of documents per chunk.
_DOCUMENT_OVERHEAD = 64


@dataclass(frozen=True)
class _SimilarityCriterion:
    width: int
    threshold: Fraction

    def links[N: (Column, np.ndarray)](self, overlap: N, sizes: N, other_sizes: N) -> N:
        """Return whether sets with these sizes and this overlap meet the Jaccard threshold."""
        union = sizes + other_sizes - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def group_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    *,
    width: int = 5,
    bands: int = 32,
    rows: int = 6,
    chunk_shingles: int = 250_000,
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles``, ``component_id`` and ``kept`` per document.

    Texts are split on ASCII whitespace, with A to Z lowercased, into shingles of ``width`` words;
    a shorter text is a single shingle. Documents are linked if the Jaccard similarity of their full
    shingle sets is at least ``threshold``. Each component is identified by its smallest id, which
    is the document kept. A pair with similarity ``s`` shares no bucket with a probability of about
    ``(1 - s**rows)**bands``: by default 6e-5 at 0.8 and 3e-7 at 0.85. ``chunk_shingles`` limits
    task size and does not affect the result.

    Texts that are null or have no words are never linked. Rows with a null id are dropped,
    duplicate ids keep the greatest text, and other columns are ignored. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    similarity = _SimilarityCriterion(
        width, Fraction(threshold).limit_denominator(10**6)
    )
    texts = prepare_texts(documents)
    sketches = store(_compute_sketches(texts, width, bands, rows), "sketches")
    exact_groups = store(_group_identical_sets(sketches), "classes")
    deduplicated = semi_join_documents(
        sketches, exact_groups.filter("doc_id = original AND n_shingles > 0")
    )

    members = store(_find_shared_buckets(deduplicated), "buckets")
    candidates = semi_join_documents(texts, members).join(
        sketches.drop("digest"), "doc_id"
    )
    candidates = store(candidates, "suspects")
    star_edges = store(
        _verify_edges(_build_star_edges(members), candidates, similarity), "stars"
    )
    eligible = _prune_candidates(
        _find_unresolved_members(members, star_edges), candidates, similarity
    )
    tiles = _assign_tiles(eligible, chunk_shingles).join(candidates, "doc_id")
    tile_edges = tiles.groupBy("low", "high").applyInArrow(
        lambda tile: _build_tile_spanning_forest(tile, similarity),
        "doc_id bigint, centre bigint",
    )

    roots = connected_components(star_edges.union(tile_edges), "doc_id", "centre")
    clustered = exact_groups.join(
        roots.withColumnRenamed("node", "original"), "original", "left"
    )
    component_id = coalesce("root", "original")
    is_kept = (col("doc_id") == component_id).alias("kept")
    return clustered.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_kept
    )


def _compute_sketches(
    texts: DataFrame, width: int, bands: int, rows_per_band: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            for start in range(0, len(block), _TEXTS_PER_SKETCH_STEP):
                batch = block.slice(start, _TEXTS_PER_SKETCH_STEP)
                sets = build_shingle_sets(batch["text"], width)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": np.diff(sets.bounds),
                        "digest": [
                            xxh3_128_digest(shingles) for shingles in sets.each()
                        ],
                        "buckets": list(
                            compute_lsh_buckets(sets, bands, rows_per_band)
                        ),
                    }
                )

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _join_totals(
    df: DataFrame, totals: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates onto ``df``, materializing them so AQE can split skewed keys."""
    totals = store(totals, "totals")
    return df.join(broadcast_if_small(totals, totals.count()), join_key, how)


def _group_identical_sets(sketches: DataFrame) -> DataFrame:
    """Map each document to its ``original``, the smallest id with an identical shingle set."""
    groups = sketches.filter("n_shingles > 0").groupBy("digest")
    id_ranges = groups.agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined = _join_totals(
        sketches, id_ranges.filter("first < last").drop("last"), "digest", "left"
    )
    return joined.select(
        "doc_id", "n_shingles", coalesce("first", "doc_id").alias("original")
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return members of multi-document buckets, with their summed bucket sizes as ``company``."""
    members = sketches.select(
        "doc_id", "n_shingles", explode("buckets").alias("bucket")
    )
    shared = _join_totals(
        members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    return shared.select(
        "bucket", "doc_id", "n_shingles", total_bucket_size.alias("company")
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build one edge from each document to its highest-ranked bucket centre, without self-loops."""
    centres = members.groupBy("bucket").agg(
        F.max(struct("company", "doc_id")).alias("centre")
    )
    centres_by_doc = _join_totals(members, centres, "bucket").groupBy("doc_id")
    return centres_by_doc.agg(F.max("centre")["doc_id"].alias("centre")).filter(
        "doc_id != centre"
    )


def _verify_edges(
    edges: DataFrame, candidates: DataFrame, similarity: _SimilarityCriterion
) -> DataFrame:
    """Keep the edges whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", "centre_text"):
            doc_sets = build_shingle_sets(block["text"], similarity.width)
            centre_sets = build_shingle_sets(block["centre_text"], similarity.width)
            pairs = zip(doc_sets.each(), centre_sets.each())
            overlap = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            is_match = similarity.links(
                overlap, np.diff(doc_sets.bounds), np.diff(centre_sets.bounds)
            )
            yield block.select(["doc_id", "centre"]).filter(is_match)

    centres = candidates.selectExpr(
        "doc_id AS centre", "text AS centre_text", "n_shingles AS size"
    )
    pairs = edges.join(candidates, "doc_id").join(centres, "centre")
    sizes = col("n_shingles"), col("size")
    size_filtered = pairs.filter(similarity.links(least(*sizes), *sizes))
    texts = size_filtered.select("doc_id", "centre", "text", "centre_text")
    return texts.mapInArrow(verify_batches, "doc_id bigint, centre bigint")


def _find_unresolved_members(members: DataFrame, star_edges: DataFrame) -> DataFrame:
    """Return members of multi-star buckets; ``stray`` flags those outside the centre's star."""
    labelled = members.join(star_edges, "doc_id", "left")
    labelled = labelled.withColumn("star", coalesce("centre", "doc_id"))
    bucket_stats = labelled.groupBy("bucket").agg(
        F.max(struct("company", "doc_id", "star")).alias("lead"),
        F.min("n_shingles").alias("smallest"),
        (F.min("star") < F.max("star")).alias("mixed"),
    )
    unresolved = _join_totals(
        labelled, bucket_stats.filter("mixed").drop("mixed"), "bucket"
    )
    in_other_star = (col("star") != col("lead.star")).alias("stray")
    flagged = unresolved.select(
        "bucket", "smallest", "lead", "doc_id", "n_shingles", in_other_star
    )
    return store(flagged, "unsettled")


def _prune_candidates(
    unresolved: DataFrame, candidates: DataFrame, similarity: _SimilarityCriterion
) -> DataFrame:
    """Drop members that have too many unique shingles to match anything in their bucket.

    This eliminates heavily edited copies, and texts that only share a passage, in linear time.
    They would otherwise be compared with every other member of their buckets.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            sets = build_shingle_sets(block["text"], similarity.width)
            shingles, first_idx, counts = np.unique(
                sets.shingles, return_index=True, return_counts=True
            )
            ids = block["doc_id"].take(offsets_to_segment_ids(sets.bounds)[first_idx])
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "doc_id": ids, "n": counts}
            )

    texts = semi_join_documents(candidates, unresolved).select("doc_id", "text")
    by_shingle = texts.mapInArrow(
        count_shingles, "shingle bigint, doc_id bigint, n bigint"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")
    ).filter("n = 1")
    with_counts = unresolved.join(
        unique_shingles.groupBy("doc_id").count(), "doc_id", "left"
    ).fillna(0, "count")
    max_overlap = col("n_shingles") - col("count")
    can_match = similarity.links(
        max_overlap, col("n_shingles"), greatest("smallest", max_overlap)
    )
    return store(with_counts.filter(can_match).drop("smallest", "count"), "hopeful")


def _assign_tiles(unresolved: DataFrame, chunk_shingles: int) -> DataFrame:
    """Assign each document a ``chunk`` and the tiles (chunk pairs) it must be compared in.

    Documents are chunked by the star of their highest-ranked bucket centre. Members flagged
    ``stray`` are paired with every chunk in their bucket, and the rest only with chunks that contain
    flagged members, so the cost stays linear for a large cluster with few flagged members.
    """
    documents = unresolved.groupBy("doc_id").agg(
        F.max("lead")["star"].alias("anchor"),
        F.max("stray").alias("stray"),
        (F.max("n_shingles") + _DOCUMENT_OVERHEAD).alias("load"),
    )
    chunk_counts = documents.groupBy("anchor").agg(
        ceil(F.sum("load") / chunk_shingles).alias("cuts")
    )
    chunk_separately = col("stray") & (col("cuts") > 1)
    chunk_id = xxhash64(
        "anchor", chunk_separately, pmod(xxhash64("doc_id"), col("cuts"))
    )
    chunks = _join_totals(documents, chunk_counts, "anchor").select(
        "doc_id", chunk_id.alias("chunk")
    )
    members = store(
        unresolved.select("bucket", "doc_id", "stray").join(chunks, "doc_id"), "chunks"
    )

    join_flag = explode(array(lit(True), ~col("stray"))).alias("stray")
    other_chunks = members.select(
        "bucket", col("chunk").alias("other"), join_flag
    ).distinct()
    tile_key = least("chunk", "other").alias("low"), greatest("chunk", "other").alias(
        "high"
    )
    return (
        members.join(other_chunks, ["bucket", "stray"])
        .select("doc_id", "chunk", *tile_key)
        .distinct()
    )


def _build_tile_spanning_forest(
    tile: pa.Table, similarity: _SimilarityCriterion
) -> pa.Table:
    """Return a spanning forest of the matching documents within one chunk or between two."""
    sets = build_shingle_sets(tile["text"].combine_chunks(), similarity.width)
    sizes = np.diff(sets.bounds)
    chunks = tile["chunk"].to_numpy()
    buckets = (
        tile["buckets"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    is_single_chunk = tile["low"][0] == tile["high"][0]

    # Drop shingles found in only one document of the tile, as they cannot add to any overlap.
    _, shingles, doc_freqs = np.unique(
        sets.shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingles] > 1
    shingles = shingles[is_shared]
    offsets = lengths_to_offsets(is_shared)[sets.bounds]
    lengths = np.diff(offsets)
    candidates = np.flatnonzero(similarity.links(lengths, sizes, lengths))

    component = np.arange(len(tile))
    in_centre = np.zeros(len(doc_freqs), np.int32)
    for next_idx, centre in enumerate(candidates, 1):
        others = candidates[next_idx:]
        max_overlap = np.minimum(lengths[others], lengths[centre])
        others = others[
            (component[others] != component[centre])
            & (is_single_chunk | (chunks[others] != chunks[centre]))
            & similarity.links(max_overlap, sizes[others], sizes[centre])
        ]
        others = others[(buckets[others] == buckets[centre]).any(axis=1)]
        if len(others):
            centre_shingles = shingles[offsets[centre] : offsets[centre + 1]]
            in_centre[centre_shingles] = 1
            hits = in_centre[shingles[ranges(offsets[others], lengths[others])]]
            in_centre[centre_shingles] = 0
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(lengths[others])[:-1], dtype=np.int64
            )
            matches = others[similarity.links(overlap, sizes[others], sizes[centre])]
            component[np.isin(component, component[matches])] = component[centre]

    doc_ids = tile["doc_id"].to_numpy()
    edges = pa.table({"doc_id": doc_ids, "centre": doc_ids[component]})
    return edges.filter(doc_ids != doc_ids[component])
