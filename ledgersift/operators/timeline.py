"""Time-series features based on the order and timing of an account's transfers.

One account may send a third of all transfers, so windows never run over raw rows. Transfers are first
aggregated by second, time slot or day, so the time range bounds the size of each window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.amounts import LARGE_AMOUNT, finite_or_null, total
from ledgersift.functions.clock import SECONDS_PER_DAY, moment
from ledgersift.operators.features import explode_by_role, sent_transfers
from ledgersift.operators.skew import HotKeys, apply_bloom_filter
from ledgersift.sources.workspace import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def rolling_activity(
    transfers: DataFrame, window_days: Sequence[int] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Compute rolling transfer counts per sender and active day, one for each length in ``window_days``."""
    daily = (
        sent_transfers(transfers)
        .where("txn_date IS NOT NULL")
        .groupBy("acct", "txn_date")
        .count()
    )
    window = Window.partitionBy("acct").orderBy(F.col("day"))
    counts = [
        F.sum("count").over(window.rangeBetween(1 - days, 0)).alias(f"count_{days}d")
        for days in window_days
    ]
    return daily.withColumn("day", F.col("txn_date").cast("long")).select(
        "acct", "txn_date", *counts
    )


def compute_transfer_gaps(transfers: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum gap in seconds between each sender's consecutive transfers."""
    per_second = (
        sent_transfers(transfers).groupBy("acct", moment().alias("moment")).count()
    )
    intraday_window = Window.partitionBy("acct", "day").orderBy("moment")
    daily = (
        per_second.withColumn("day", F.expr(f"moment DIV {SECONDS_PER_DAY}"))
        .withColumn("gap", F.col("moment") - F.lag("moment").over(intraday_window))
        .groupBy("acct", "day")
        .agg(
            F.expr("sum(if(moment IS NULL, 0, count)) AS timed_rows"),
            F.expr("min(moment) AS first"),
            F.expr("max(moment) AS last"),
            F.expr("min(if(count > 1 AND moment IS NOT NULL, 0, gap)) AS gap_min"),
            F.expr("max(gap) AS gap_max"),
        )
    )
    return (
        daily.withColumn(
            "overnight",
            F.col("first")
            - F.lag("last").over(Window.partitionBy("acct").orderBy("day")),
        )
        .groupBy("acct")
        .agg(
            F.expr("sum(timed_rows) AS timed_rows"),
            F.expr(
                "try_divide(max(last) - min(first), sum(timed_rows) - 1) AS gap_mean"
            ),
            F.expr("min(least(gap_min, overnight)) AS gap_min"),
            F.expr("max(greatest(gap_min, gap_max, overnight)) AS gap_max"),
        )
    )


def find_large_bursts(
    transfers: DataFrame,
    amount_threshold: float = LARGE_AMOUNT,
    window_secs: int = 3_600,
    min_rows: int = 3,
) -> DataFrame:
    """Return each sender's sliding window with the most large transfers, if it has at least ``min_rows``.

    Ties go to the earliest window. Rows are partitioned into time blocks, and those near the end of a
    block are replicated into the next one so that windows crossing the boundary are complete.
    """
    block_secs = 24 * window_secs
    per_second = (
        sent_transfers(transfers)
        .where(
            (F.col("txn_amt") > amount_threshold) & (F.col("txn_amt") < float("inf"))
        )
        .groupBy("acct", moment().alias("end_moment"))
        .agg(F.count("*").alias("row_count"), F.sum(finite_or_null()).alias("amount"))
        .where("end_moment IS NOT NULL")
        .withColumn("own_block", F.expr(f"floor(end_moment / {block_secs})"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(own_block, floor((end_moment + {window_secs}) / {block_secs})))"
            ),
        )
    )
    window = (
        Window.partitionBy("acct", "block")
        .orderBy("end_moment")
        .rangeBetween(-window_secs, 0)
    )
    return (
        per_second.withColumn("burst_rows", F.sum("row_count").over(window))
        .withColumn("burst_amount", F.sum("amount").over(window))
        .where(f"block = own_block AND burst_rows >= {min_rows}")
        .groupBy("acct")
        .agg(
            F.expr(
                "max_by(struct(end_moment, burst_rows, burst_amount), struct(burst_rows, -end_moment)) AS top"
            )
        )
        .select("acct", "top.*")
    )


def find_fan_out_runs(
    transfers: DataFrame, max_gap: int = 600, min_recipients: int = 5
) -> DataFrame:
    """Find runs of transfers at most ``max_gap`` seconds apart that pay at least ``min_recipients`` other accounts.

    A sender's transfers in one slot of ``max_gap`` seconds always share a run, so sessionization works on slots.
    Only runs with enough rows to qualify are joined back to their transfers to count distinct recipients.
    """
    payments = (
        sent_transfers(transfers)
        .withColumns(
            {
                "recipient": F.nullif("to_acct", "acct"),
                "moment": moment(),
                "amount": finite_or_null(),
            }
        )
        .withColumns(
            {
                "slot": F.expr(f"floor(moment / {max_gap})"),
                "day": F.col("txn_date").cast("long"),
            }
        )
    )

    slot_window = Window.partitionBy("acct").orderBy("slot")
    is_run_start = F.col("first") - F.lag("last").over(slot_window) > max_gap
    slots = materialize(
        payments.groupBy("acct", "slot")
        .agg(
            F.min("moment").alias("first"),
            F.max("moment").alias("last"),
            F.count("*").alias("row_count"),
        )
        .where("first IS NOT NULL")
        .withColumn("run", F.count_if(is_run_start).over(slot_window))
        .withColumn(
            "rows_in_run", F.sum("row_count").over(Window.partitionBy("acct", "run"))
        )
        .where(F.col("rows_in_run") >= min_recipients)
        .select("acct", "slot", "run", "row_count")
    )
    # Key the Bloom filter by day: keying it by slot would parse every time string again.
    first_day, last_day = (
        F.floor((F.col("slot") * max_gap + offset) / SECONDS_PER_DAY)
        for offset in (0, max_gap - 1)
    )
    pruned = apply_bloom_filter(
        payments,
        slots.select("acct", F.explode(F.sequence(first_day, last_day)).alias("day")),
    )
    pruned = pruned.withColumn("payment", F.hash("recipient", "moment", "amount"))
    return (
        HotKeys.from_sizes(slots, "row_count", "acct", "slot")
        .join(
            pruned,
            slots.select("acct", "slot", "run"),
            ["acct", "slot"],
            spread_by="payment",
        )
        .groupBy("acct", "run")
        .agg(
            F.min("moment").alias("start_moment"),
            F.max("moment").alias("end_moment"),
            F.count("*").alias("row_count"),
            F.count_distinct("recipient").alias("recipients"),
            total("amount").alias("amount"),
        )
        .where(F.col("recipients") >= min_recipients)
        .drop("run")
    )


def compute_pass_through(transfers: DataFrame) -> DataFrame:
    """Compute how much of each account's inflow from other accounts is forwarded by the next day.

    Daily outflow is matched to inflow in FIFO order: first the remainder of the previous day's inflow,
    then the current day's. Each account's daily totals are collected into an array and reduced in date order.
    """
    valid_transfers = transfers.where(
        "NOT from_acct <=> to_acct AND txn_date IS NOT NULL"
    ).where(finite_or_null() > 0)
    daily_flows = (
        explode_by_role(
            valid_transfers.withColumn("amount", finite_or_null()),
            ["txn_date", "amount"],
        )
        .groupBy("acct", F.expr("bigint(txn_date) AS day"))
        .agg(
            F.expr("sum(if(sends, 0, amount)) AS inflow"),
            F.expr("sum(if(sends, amount, 0)) AS outflow"),
        )
    )
    carryover = "if(today.day = before.day + 1, before.unspent, 0)"
    forwarded = f"""reduce(
        array_sort(collect_list(struct(day, inflow, outflow))),
        struct(bigint(NULL) AS day, 0D AS unspent, 0D AS forwarded),
        (before, today) -> struct(
            today.day,
            greatest(least({carryover} + today.inflow - today.outflow, today.inflow), 0) AS unspent,
            before.forwarded + least({carryover} + today.inflow, today.outflow) AS forwarded)
    ).forwarded"""
    return (
        daily_flows.groupBy("acct")
        .agg(
            F.sum("inflow").alias("received"),
            F.sum("outflow").alias("sent"),
            F.expr(forwarded).alias("forwarded"),
        )
        .where("received > 0")
        .withColumn("forwarded_share", F.expr("forwarded / received"))
    )
