"""Mix sources to target weights by Pareto order sampling (Rosén, 1997)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.llm.columns import words
from ledgersift.operators.ordering import running_totals
from ledgersift.operators.skew import HotKeys
from ledgersift.sources.tables import create_small_dataframe
from ledgersift.sources.workspace import (
    keeps_only_result,
    materialize,
    materialize_with_metric,
)

# The plan has one row per source and power-of-two size band. Plans above this limit use a salted shuffle join.
MAX_BROADCAST_ROWS = 200_000

# Non-null join key for a source. Sorts by code point, with the null source last.
_SOURCE_KEY_EXPR = "coalesce(concat('0', string(source)), '1') AS source_key"
_BAND_KEYS = ["source_key", "band"]

Weights = Mapping[str | None, float] | Sequence[float]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_copies: int = 3,
    length_bias: float = 0.5,
    seed: int = 42,
) -> DataFrame:
    """Add ``copies`` (how many times a document is sampled), ``size`` in words, ``source_size`` and ``target``.

    ``budget_share`` of all words is allocated to sources by weight, capped at ``max_copies`` times each source's size.
    A list of weights is assigned round-robin to sources in code point order; sources not in a mapping get weight 0.

    Every document gets as many full copies as fit in its source's target. For the remainder, its inclusion probability
    is proportional to its size (rounded down to a power of two) raised to ``length_bias``; a probability of one adds a
    guaranteed copy. Other documents are ranked by random odds divided by inclusion odds. The sample size is fixed in
    words: the sample is the prefix of the ranking closest to the target, and is off by at most half a document.

    Null is a separate source and sorts last. A null or empty text has size 0 and no copies. The random number is a
    hash of ``seed``, id and text, so sampling is deterministic and duplicate rows get the same result. Other columns
    pass through, but existing columns with the same names as the added ones are overwritten. Empty input produces empty
    output. Any number of sources is supported, and no text is shuffled unless the plan exceeds ``MAX_BROADCAST_ROWS``.
    """
    if any(
        weight < 0
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ):
        raise ValueError("weights must not be negative")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    word_count = F.size(words(F.coalesce("text", F.lit("")))).cast("long")
    drawn = docs.drop("size", "source_size", "target", "copies").select(
        F.struct("*").alias("row"),
        F.expr(_SOURCE_KEY_EXPR),
        F.explode(F.array(word_count)).alias("size"),
        (uniform / (1 - uniform)).alias("random_odds"),
    )
    drawn = drawn.withColumn("band", F.length(F.bin("size")))

    plan_df = _build_sampling_plan(
        docs.sparkSession,
        drawn.drop("row"),
        weights,
        budget_share,
        max_copies,
        length_bias,
    )
    copies_expr = "if(size > 0, certain + if(rank <= last_rank, 1, 0), 0) AS copies"
    return _rank_documents(drawn, plan_df).selectExpr(
        "row.*", "size", "source_size", "target", copies_expr
    )


@keeps_only_result
def _build_sampling_plan(
    spark: SparkSession,
    drawn: DataFrame,
    weights: Weights,
    budget_share: float,
    max_copies: int,
    length_bias: float,
) -> DataFrame:
    """Compute guaranteed copies (``certain``), extra-copy ``odds`` and the ``last_rank`` cutoff per source and band."""
    sizes_df = materialize(drawn)
    counts_df = sizes_df.groupBy(*_BAND_KEYS).agg(
        F.sum("size").alias("words"), F.count("*").alias("documents")
    )
    bands_df, total_words = materialize_with_metric(counts_df, F.sum("words"))
    sources_df = _with_weight(
        bands_df.groupBy("source_key").agg(F.sum("words").alias("source_size")), weights
    )
    targets_df = _compute_source_targets(
        sources_df, budget_share * (total_words or 0), max_copies
    )
    odds_df = materialize(
        _with_sampling_odds(bands_df.join(targets_df, "source_key"), length_bias)
    )
    return odds_df.join(_compute_rank_cutoffs(sizes_df, odds_df), "source_key", "left")


def _with_weight(sources_df: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping) or not weights:
        rows = [(source, float(weight)) for source, weight in dict(weights).items()]
        weights_df = create_small_dataframe(
            sources_df.sparkSession, rows, "source string, weight double"
        )
        return sources_df.join(
            weights_df.selectExpr(_SOURCE_KEY_EXPR, "weight"), "source_key", "left"
        ).fillna({"weight": 0})
    numbered_df = running_totals(
        sources_df.withColumn("sources", F.lit(1)), [], F.col("source_key"), ["sources"]
    )
    round_robin_weight = F.get(
        F.lit([float(weight) for weight in weights]),
        F.expr(f"int((sources_so_far - 1) % {len(weights)})"),
    )
    return numbered_df.select(*sources_df.columns, round_robin_weight.alias("weight"))


def _water_filling_level(
    budget: Column, remaining_caps: Column, cumulative_weight: Column
) -> Column:
    """Return the allocation per unit of weight at which the capped allocations sum to ``budget``.

    Rows must be sorted by cap / weight, descending. Each row gives a candidate level by assuming that only the rows
    after it are capped. A wrong assumption underestimates the level, so the maximum is the correct one.
    """
    return F.max(F.try_divide(budget - remaining_caps, cumulative_weight))


def _compute_source_targets(
    sources_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    capped_df = sources_df.withColumn("cap", F.col("source_size") * max_copies)
    sort_key = F.struct(F.expr("-cap / weight"), "source_key")
    cumulative_df = running_totals(
        capped_df.where("weight > 0"), [], sort_key, ["cap", "weight"]
    )
    (level,) = cumulative_df.agg(
        _water_filling_level(
            F.lit(budget), F.expr("cap_total - cap_so_far"), F.col("weight_so_far")
        )
    ).first()
    return capped_df.select(
        "source_key",
        "source_size",
        F.least("cap", F.col("weight") * (level or 0)).alias("target"),
    )


def _with_sampling_odds(bands_df: DataFrame, length_bias: float) -> DataFrame:
    """Add ``certain``, ``odds`` and ``room``, the source's remaining word budget for random sampling.

    ``odds`` is null for bands that are not randomly sampled. Windows stay small because a source has under 64 bands.
    """
    source_window = Window.partitionBy("source_key")
    running_window = source_window.orderBy("lift", "band")
    remainder = F.expr("target - whole * source_size")
    words_after = F.col("source_size") - F.sum("words").over(running_window)
    return (
        bands_df.withColumn("whole", F.expr("floor(target / greatest(source_size, 1))"))
        .withColumn("lift", F.pow(2.0, F.col("band") * length_bias))
        .withColumns(
            {
                "words_after": words_after,
                "weight_so_far": F.sum(F.expr("words * lift")).over(running_window),
            }
        )
        .withColumn(
            "level",
            _water_filling_level(
                remainder, F.col("words_after"), F.col("weight_so_far")
            ).over(source_window),
        )
        .withColumn("chance", F.expr("least(greatest(level * lift, 0), 1)"))
        .withColumn(
            "room",
            F.sum(F.expr("if(chance < 1, chance * words, 0)")).over(source_window),
        )
        .withColumn("odds", F.expr("nullif(try_divide(chance, 1 - chance), 0)"))
        .selectExpr(
            *bands_df.columns, "whole + floor(chance) AS certain", "odds", "room"
        )
    )


def _rank_documents(drawn: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Join each document to the materialized sampling plan and add its sampling ``rank``."""
    if plan_df.count() <= MAX_BROADCAST_ROWS:
        joined_df = drawn.join(F.broadcast(plan_df), _BAND_KEYS, "left")
    else:
        hot_keys = HotKeys.from_sizes(plan_df, "documents", *_BAND_KEYS)
        joined_df = hot_keys.join(
            drawn, plan_df, _BAND_KEYS, spread_by="random_odds", how="left"
        )
    return joined_df.withColumn("rank", F.expr("random_odds / odds"))


def _compute_rank_cutoffs(sizes_df: DataFrame, odds_df: DataFrame) -> DataFrame:
    """Return the maximum sampled rank for each source.

    A single range-partitioned running total covers all sources, so neither a large source nor many small ones overload
    one task. A sentinel row after each source's documents resets the total to zero.
    """
    candidates_df = (
        _rank_documents(sizes_df, odds_df)
        .where("rank IS NOT NULL")
        .select("source_key", "room", "rank", "size")
    )
    sentinels_df = odds_df.where("odds IS NOT NULL").selectExpr(
        "source_key", "NULL", "double('inf')", "-words"
    )
    rank_sizes_df = (
        candidates_df.union(sentinels_df)
        .groupBy("source_key", "room", "rank")
        .agg(F.sum("size").alias("size"))
    )
    cumulative_df = running_totals(
        rank_sizes_df, [], F.struct("source_key", "rank"), ["size"]
    )
    return (
        cumulative_df.where("size_so_far - size / 2 <= room")
        .groupBy("source_key")
        .agg(F.max("rank").alias("last_rank"))
    )
