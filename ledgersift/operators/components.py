"""Connected components of the account transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.amounts import rounded_sum
from ledgersift.operators.features import flagged_accounts, with_label
from ledgersift.operators.network import Network, pair_amount
from ledgersift.operators.skew import HotKeys, can_be_skewed
from ledgersift.sources.workspace import materialize, materialize_with_count

_STEPS_TO_LEADER = 3


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``acct`` to ``root``, its component's representative account. Isolated accounts are excluded.

    The graph is contracted until no edges remain (Lacki, Mirrokni and Wlodarczyk, 2018): every account
    merges into a nearby one with a small hash. Reseeding the hash each iteration shrinks any graph, including
    long chains, by a constant factor, so the number of iterations is logarithmic in the graph size.
    """
    edges, edge_count = _deduplicate_edges(pairs, "from_acct", "to_acct")
    contractions: list[tuple[DataFrame, HotKeys]] = []
    while edge_count:
        leaders, hubs = _choose_leaders(
            edges, seed=len(contractions), may_have_hubs=can_be_skewed(edge_count)
        )
        contractions.append(
            (
                leaders,
                (
                    HotKeys.of(leaders, "leader")
                    if can_be_skewed(edge_count)
                    else HotKeys()
                ),
            )
        )
        low_mapped = hubs.join(
            edges, leaders.toDF("low", "low_leader"), "low", spread_by="high"
        )
        both_mapped = hubs.join(
            low_mapped, leaders.toDF("high", "high_leader"), "high", spread_by="low"
        )
        edges, edge_count = _deduplicate_edges(both_mapped, "low_leader", "high_leader")

    roots = edges.toDF("acct", "root").limit(0)
    for leaders, hot_leaders in reversed(contractions):
        joined = hot_leaders.join(
            leaders,
            roots.toDF("leader", "root"),
            "leader",
            spread_by="acct",
            how="left",
        )
        roots = joined.selectExpr("acct", "coalesce(root, leader) AS root")
    return roots


def account_components(network: Network, alerts: DataFrame) -> DataFrame:
    """Return every account with its component's ID (the minimum ``acct``), size and flagged member count."""
    with_roots = network.accounts.join(
        connected_components(network.pairs), "acct", "left"
    )
    members = materialize(
        with_label(with_roots, alerts).selectExpr(
            "acct", "coalesce(root, acct) AS root", "label"
        )
    )
    components = materialize(
        members.groupBy("root").agg(
            F.min("acct").alias("component"),
            F.count("*").alias("members"),
            F.sum("label").alias("flagged_members"),
        )
    )
    hot_roots = HotKeys.from_sizes(components, "members", "root")
    return hot_roots.join(members, components, "root", spread_by="acct").drop(
        "root", "label"
    )


def suspicious_groups(
    transfers: DataFrame, alerts: DataFrame, predicted: DataFrame
) -> DataFrame:
    """Summarize each connected component of suspects: the flagged accounts plus those in ``predicted``."""
    network = Network.of(transfers, pair_amount())
    suspects = materialize(
        flagged_accounts(alerts).union(predicted.select("acct")).distinct()
    )
    sent = network.attach(
        network.pairs.where("from_acct != to_acct"),
        suspects,
        "from_acct",
        "to_acct",
        "left_semi",
    )
    suspect_edges = materialize(
        network.attach(sent, suspects, "to_acct", "from_acct", "left_semi")
    )

    outflows = suspect_edges.groupBy(F.col("from_acct").alias("acct")).agg(
        F.sum("row_count").alias("row_count"), F.sum("amount").alias("amount")
    )
    return (
        with_label(connected_components(suspect_edges), alerts)
        .join(outflows, "acct", "left")
        .groupBy("root")
        .agg(
            F.min("acct").alias("first_acct"),
            F.count("*").alias("members"),
            F.sum("label").alias("flagged_members"),
            F.sum("row_count").alias("inner_rows"),
            rounded_sum("amount").alias("inner_amount"),
        )
        .drop("root")
    )


def _deduplicate_edges(
    edges: DataFrame, src_col: str, dst_col: str
) -> tuple[DataFrame, int]:
    """Materialize the distinct undirected edges, excluding self-loops, and return them with their count."""
    non_loops = edges.where(f"{src_col} != {dst_col}")
    return materialize_with_count(
        non_loops.selectExpr(
            f"least({src_col}, {dst_col}) AS low",
            f"greatest({src_col}, {dst_col}) AS high",
        ).distinct()
    )


def _choose_leaders(
    edges: DataFrame, seed: int, may_have_hubs: bool
) -> tuple[DataFrame, HotKeys]:
    """Return each account's ``leader`` for one contraction, and the hub accounts as hot keys.

    Repeatedly following the neighbour with the smallest hash quickly converges on two accounts that point
    to each other. The one with the smaller hash becomes the leader.
    """
    min_neighbours = materialize(
        edges.selectExpr("stack(2, low, high, high, low) AS (acct, other)")
        .groupBy("acct")
        .agg(
            F.expr(f"min_by(other, xxhash64({seed}, other)) AS choice"),
            F.expr("count(*) AS degree"),
        )
    )
    # Only an account's neighbours can point to it, so the hubs are the only hot keys in these joins.
    hubs = (
        HotKeys.from_sizes(min_neighbours, "degree", "acct")
        if may_have_hubs
        else HotKeys()
    )
    leaders = min_neighbours.selectExpr(
        "acct", f"if(xxhash64({seed}, acct) < xxhash64({seed}, choice), acct, choice)"
    )
    for _ in range(_STEPS_TO_LEADER):
        joined = hubs.join(
            min_neighbours, leaders.toDF("choice", "leader"), "choice", spread_by="acct"
        )
        leaders = joined.select("acct", "leader")
    return materialize(leaders), hubs
