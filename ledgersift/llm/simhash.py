"""Near-duplicate text detection with SimHash (Charikar, 2002) and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints are within Hamming distance ``d``, at least one of their ``m`` segments is within ``d // m``. Each
fingerprint is therefore indexed by each of its segments and probes the small Hamming ball around each one. Candidates
are verified on all 64 bits, and no matching pair is missed.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.linking import (
    assign_tiles,
    compare_tiles,
    label_components,
    extract_tile_edges,
    with_component_id,
)
from ledgersift.operators.skew import HotKeys
from ledgersift.sources.workspace import materialize

SEED = 42
BLOCK_ROWS = 1_024

_SHINGLE_BATCH_SIZE = 50_000


def compute_simhash(text: bytes, shingle_words: int = 3) -> int:
    """Return the signed 64-bit SimHash of a text: a bitwise majority vote over the XXH64 hashes of its shingles.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than ``shingle_words``
    words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(digests) // 8
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def find_near_duplicate_texts(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Fingerprints match if they differ in at most ``max_distance`` bits. ``segments`` only affects performance: more
    segments mean fewer probes but larger buckets. Two suit corpora of up to a few billion distinct texts.

    Null or blank texts have fingerprint 0 and are matched like any other; long texts are not truncated. Duplicate
    rows and ids are preserved. Rows with a null id are matched too, but ``component_id`` is null only if all ids in
    the component are null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    nodes, components = _cluster_fingerprints(fingerprints, max_distance, segments)
    labelled = HotKeys.from_sizes(nodes, "copies", "node").join(
        fingerprints, components, "node", spread_by="identity"
    )
    return labelled.selectExpr("identity.doc_id", "node AS fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, segments: int = 2
) -> DataFrame:
    """Keep exactly one full row per component of ``find_near_duplicate_texts``, choosing the minimum id.

    Ties on id are broken by a hash of the text. If the text is also the same, an arbitrary row is kept.
    """
    _, components = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, segments
    )
    canonical_keys = components.groupBy("root").agg(
        F.min("first_row").alias("identity")
    )
    keyed_rows = docs.select(F.struct("*").alias("row"), _row_key()).dropDuplicates(
        ["identity"]
    )
    return keyed_rows.join(canonical_keys, "identity", "left_semi").select("row.*")


def _row_key() -> Column:
    """Build a key that distinguishes rows with duplicate ids and sorts by id, nulls last."""
    key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    # Nullable fields make the type match the materialized copy, so joining the two needs no extra shuffle.
    return key.cast("struct<nameless: boolean, doc_id: long, text_hash: long>").alias(
        "identity"
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    return materialize(
        docs.select(_row_key(), fingerprint(F.col("text").cast("binary")).alias("node"))
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, segments: int
) -> tuple[DataFrame, DataFrame]:
    """Return the graph nodes, one per distinct fingerprint, and the same nodes labelled with their components."""
    agg_exprs = [
        "min(identity.doc_id) AS first_id",
        "min(identity) AS first_row",
        "count(*) AS copies",
    ]
    nodes = materialize(fingerprints.groupBy("node").agg(*map(F.expr, agg_exprs)))
    tiled = assign_tiles(
        materialize(_probe_lsh_buckets(nodes, max_distance, segments)), BLOCK_ROWS
    )
    edges = compare_tiles(
        tiled, partial(_verify_candidates, max_distance), "node long, other long"
    )
    return nodes, with_component_id(nodes, edges)


def _probe_lsh_buckets(nodes: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Assign each ``node`` to its segments' buckets and to the non-empty buckets within their Hamming balls.

    When two segments differ, only the larger value probes the smaller, which halves the number of probes.
    """
    if not 2 <= segments <= 64:
        raise ValueError("a fingerprint must be cut into 2 to 64 segments")
    segment_exprs = []
    for segment_id, (low, high) in enumerate(
        pairwise(64 * i // segments for i in range(segments + 1))
    ):
        bits = [1 << bit for bit in range(high - low)]
        flip_masks = [
            sum(flipped)
            for size in range(max_distance // segments + 1)
            for flipped in combinations(bits, size)
        ]
        bucket_expr = (
            f"{segment_id << 32}L | (shiftrightunsigned(node, {low}) & {sum(bits)}L)"
        )
        segment_exprs.append(
            f"struct({bucket_expr} AS own, array({', '.join(f'{mask}L' for mask in flip_masks)}) AS flips)"
        )
    node_segments = nodes.selectExpr(
        "node", f"inline(array({', '.join(segment_exprs)}))"
    )
    entries = node_segments.selectExpr("own AS bucket", "node")
    probes = (
        node_segments.selectExpr("node", "own", "explode(flips) AS flip")
        .where("(own ^ flip) < own")
        .selectExpr("own ^ flip AS bucket", "node")
    )
    occupied_buckets = materialize(entries.select("bucket").distinct())
    return entries.unionByName(probes.join(occupied_buckets, "bucket", "left_semi"))


def _verify_candidates(
    max_distance: int, left: pa.RecordBatch, right: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Return a spanning forest of a tile's fingerprint pairs with full Hamming distance at most ``max_distance``."""
    diff_bits = np.bitwise_xor.outer(
        left["node"].to_numpy(), right["node"].to_numpy()
    ).view(np.uint64)
    nodes, src, dst = extract_tile_edges(
        left, right, np.bitwise_count(diff_bits) <= max_distance
    )
    if not len(src):
        return None
    root = label_components(len(nodes), src, dst)
    return pa.record_batch({"node": nodes, "other": nodes.take(root)}).filter(
        root != np.arange(len(nodes))
    )
