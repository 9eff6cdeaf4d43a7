"""Joins and expansions that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with fewer rows than this is not worth splitting.
HOT_ROWS = 10_000
# Only the largest keys are split. Any other key holds less than a thousandth of the rows.
MAX_HOT_KEYS = 1_000
SALTS = 1_024
# The number of 64-bit words in a sieve.
BLOOM_FILTER_WORDS = 2**19


@dataclass(frozen=True)
class HotKeys:
    """The join keys that hold too many rows for one task, as hashes.

    They only decide how a join is spread over tasks, never which rows it returns, so a set found once
    can serve every later join of the same or a smaller table.
    """

    hashes: tuple[int, ...] = ()

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> HotKeys:
        """Find them by counting rows."""
        return cls.from_sizes(rows.groupBy(*keys).count(), "count", *keys)

    @classmethod
    def from_sizes(cls, sizes: DataFrame, size: str, *keys: str) -> HotKeys:
        """Find them in a table that has one row per key, with the key's number of rows."""
        largest = (
            sizes.where(F.col(size) >= HOT_ROWS)
            .orderBy(F.desc(size))
            .limit(MAX_HOT_KEYS)
        )
        return cls(tuple(row[0] for row in largest.select(F.xxhash64(*keys)).collect()))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to a ``lookup`` with one row per key: inner, left, left semi or left anti.

        The rows of a hot key are salted by the hash of ``spread_by``, which must vary among them, and
        its lookup row is copied once per salt. Salting by content keeps task retries exact.
        """
        keys = [on] if isinstance(on, str) else list(on)
        if not self.hashes:
            return rows.join(lookup, keys, how)
        if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
            raise TypeError(
                f"{keys} must have the same types on both sides, or their hashes would differ"
            )
        salts = self._salts(keys)
        salted = rows.withColumn("_salt", F.pmod(F.hash(spread_by), salts))
        copies = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        return salted.join(copies, [*keys, "_salt"], how).drop("_salt")

    def _salts(self, keys: Sequence[str]) -> Column:
        listed = ", ".join(f"{value}L" for value in self.hashes)
        return F.expr(f"if(xxhash64({', '.join(keys)}) IN ({listed}), {SALTS}, 1)")


def can_be_skewed(rows: int) -> bool:
    """Whether a table of this size can hold a hot key, so that looking for one is worth a job."""
    return rows >= HOT_ROWS


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """All the rows that match a row of ``keys`` and a few others, so that an exact join has little left to shuffle.

    Each key sets one bit in a table of bounded size, which is broadcast.
    """
    if rows.select(*keys.columns).dtypes != keys.dtypes:
        raise TypeError(
            f"{keys.columns} must have the same types on both sides, or their hashes would differ"
        )
    digest = f"xxhash64({', '.join(keys.columns)})"
    word = F.expr(f"pmod(shiftright({digest}, 6), {BLOOM_FILTER_WORDS}) AS _word")
    bit = f"shiftleft(1L, int(pmod({digest}, 64)))"
    sieve = F.broadcast(keys.groupBy(word).agg(F.expr(f"bit_or({bit}) AS _bits")))
    return (
        rows.select("*", word)
        .join(sieve, "_word")
        .where(f"(_bits & {bit}) != 0")
        .select(*rows.columns)
    )


def repeat_rows(rows: DataFrame, times: str) -> DataFrame:
    """Emit each row as often as its column ``times`` says, sharing a large count among tasks."""
    chunks = rows.withColumn(
        "_chunk", F.expr(f"explode(sequence(0L, ({times} - 1) DIV {HOT_ROWS}))")
    )
    in_chunk = f"int(least({times} - _chunk * {HOT_ROWS}, {HOT_ROWS}))"
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_copy", F.expr(f"explode(array_repeat(0, {in_chunk}))"))
        .drop(times, "_chunk", "_copy")
    )
