"""Range-partition a corpus by ``doc_id`` into shards that hold about the same amount of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.llm.columns import sanitized_text
from ledgersift.operators.ordering import running_totals
from ledgersift.sources.workspace import materialize, short_lived_tables

SHARD_BYTES = 8 << 20
# At this limit the shard size grows instead of the shard count, which caps the list of boundary ids.
MAX_SHARDS = 100_000


def build_sorted_shards(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Return ``shard``, ``doc_id`` and ``text``, one partition per shard, sorted by id (nulls first) and then by text.

    Boundaries come from exact running totals rather than sampling as in ``repartitionByRange``, so shards are
    deterministic across runs and clusters. The texts are shuffled once. Rows with the same id stay in one shard.
    """
    bounds = _compute_shard_bounds(docs, shard_bytes)
    doc_id = F.col("doc_id").cast("long")
    return (
        docs.select(
            _bisect_right(bounds, doc_id).alias("shard"),
            doc_id.alias("doc_id"),
            sanitized_text().alias("text"),
        )
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("doc_id", "text")
    )


def _compute_shard_bounds(docs: DataFrame, shard_bytes: int) -> list[int]:
    """Return the ids at which the cumulative corpus size crosses a multiple of the shard size."""
    doc_sizes = docs.groupBy("doc_id").agg(
        F.expr("sum(zeroifnull(octet_length(text)) + 1) AS bytes")
    )
    shard_size_sql = f"greatest({shard_bytes}, bytes_total DIV {MAX_SHARDS} + 1)"
    with short_lived_tables(docs.sparkSession):
        cumulative_sizes = running_totals(
            materialize(doc_sizes.where("doc_id IS NOT NULL")),
            [],
            F.col("doc_id"),
            ["bytes"],
        )
        boundary_docs = cumulative_sizes.where(
            f"(bytes_so_far - bytes) DIV {shard_size_sql} < bytes_so_far DIV {shard_size_sql}"
        )
        return sorted(doc_id for (doc_id,) in boundary_docs.select("doc_id").collect())


def _bisect_right(bounds: list[int], value: Column) -> Column:
    """Count the bounds less than or equal to ``value`` using binary search. ``bounds`` must be sorted ascending."""
    bounds_array = F.from_json(F.lit(str(bounds)), "array<bigint>")
    steps = F.lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(bounds_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
