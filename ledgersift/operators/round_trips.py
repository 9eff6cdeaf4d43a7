"""Round-trip detection: transfers that complete a cycle of three or four accounts within a time limit.

Cycles are found in the account graph first, then matched to individual transfers. Each cycle is enumerated once,
from its highest-degree account through lower-degree ones (Chiba and Nishizeki, 1985). This avoids joining a hub's
senders to its recipients while still finding every cycle through a hub. A path is pruned as soon as one edge's last
transfer is too long before another edge's first. Joins use numeric account IDs; the keys are restored at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersift.functions.amounts import finite_or_null
from ledgersift.functions.clock import SECONDS_PER_DAY, moment
from ledgersift.operators.features import with_label
from ledgersift.operators.network import Network
from ledgersift.operators.skew import HotKeys, can_be_skewed, apply_bloom_filter
from ledgersift.sources.workspace import materialize, materialize_with_count

_EDGE_KEYS = ["from_acct", "to_acct"]
_SECONDS_PER_HOUR = 3_600


def find_round_trips(
    transfers: DataFrame, alerts: DataFrame, max_days: int = 30
) -> DataFrame:
    """Return one row per route with a round trip, including the start and end time of its fastest trip.

    A trip is a transfer from each account on the route to the next, and from the last back to the first, in strictly
    increasing time order. Only transfers with a valid timestamp and a finite, positive amount are considered.
    """
    timestamped = (
        transfers.where("from_acct != to_acct")
        .where(finite_or_null() > 0)
        .select(*_EDGE_KEYS, moment().alias("moment"))
    )
    valid_transfers = timestamped.where("moment IS NOT NULL")
    max_seconds = max_days * SECONDS_PER_DAY
    network = Network.of(
        valid_transfers, F.min("moment").alias("begins"), F.max("moment").alias("ends")
    )
    relays = network.numbered_relays(F.expr("out_degree + in_degree"))
    rotations = "transform(circle, (acct, turn) -> slice(concat(circle, circle), turn + 1, size(circle)))"
    routes = materialize(
        _find_cycles(relays, max_seconds).selectExpr(
            f"explode({rotations}) AS route", "begins", "ends"
        )
    )
    route_accounts = relays.accounts.join(
        routes.selectExpr("route[0] AS acct").distinct(), "acct", "left_semi"
    )
    labelled = with_label(
        route_accounts.selectExpr("name AS acct", "acct AS number"), alerts
    )
    members = materialize(
        labelled.selectExpr("number AS acct", "acct AS name", "label")
    )
    trips = _find_fastest_trips(
        routes,
        _get_route_transfers(routes, valid_transfers, network, relays, members),
        max_seconds,
    )
    return _restore_account_keys(trips, relays, members).selectExpr(
        "route[0] AS first_acct",
        "route[1] AS second_acct",
        "route[2] AS third_acct",
        "element_at(route, -1) AS last_acct",
        "size(route) AS members",
        "flagged_members",
        "trip.start AS start_moment",
        "trip.now AS end_moment",
    )


def _find_cycles(relays: Network, max_seconds: int) -> DataFrame:
    """Find each directed cycle (``circle``) of three or four accounts, starting at its highest ID (highest degree).

    A cycle is pruned if no interval of ``max_seconds`` overlaps the active period of every edge.
    Across its edges, ``begins`` is the latest first-transfer time and ``ends`` the earliest last-transfer time.
    """
    edges = relays.links.select(*_EDGE_KEYS, "begins", "ends")

    def prune_by_time(paths: DataFrame) -> DataFrame:
        bounds = {
            "begins": F.greatest("begins", "next_begins"),
            "ends": F.least("ends", "next_ends"),
        }
        return (
            paths.withColumns(bounds)
            .drop("next_begins", "next_ends")
            .where(F.col("begins") - F.col("ends") <= max_seconds)
        )

    def find_two_hop_paths(hops: DataFrame, middle_col: str) -> DataFrame:
        first_hop = hops.toDF("top", "acct", "begins", "ends").where("acct < top")
        second_hop = hops.toDF(middle_col, "far", "next_begins", "next_ends")
        return prune_by_time(
            relays.attach(second_hop, first_hop, middle_col, "far").where("far < top")
        )

    direct = edges.toDF("far", "top", "begins", "ends").where("far < top")
    indirect = find_two_hop_paths(
        edges.select("to_acct", "from_acct", "begins", "ends"), "fourth"
    )
    return_paths = indirect.unionByName(direct, allowMissingColumns=True)
    closing_paths = return_paths.withColumnsRenamed(
        {"begins": "next_begins", "ends": "next_ends"}
    )
    return (
        prune_by_time(
            find_two_hop_paths(edges, "second").join(closing_paths, ["top", "far"])
        )
        .where("NOT second <=> fourth")
        .selectExpr(
            "array_compact(array(top, second, far, fourth)) AS circle", "begins", "ends"
        )
    )


def _get_route_transfers(
    routes: DataFrame,
    transfers: DataFrame,
    network: Network,
    relays: Network,
    members: DataFrame,
) -> DataFrame:
    """Return the ``moment`` of each transfer between consecutive accounts on a route, with numeric account IDs."""
    legs = routes.selectExpr("route[0] AS payer", "route[1] AS payee").distinct()
    legs = relays.attach(
        legs, members.selectExpr("acct", "name AS from_acct"), "payer", "payee"
    )
    legs = materialize(
        relays.attach(
            legs, members.selectExpr("acct", "name AS to_acct"), "payee", "payer"
        )
    )
    hot_edges = HotKeys.from_sizes(network.pairs, "row_count", *_EDGE_KEYS)
    matched = hot_edges.join(
        apply_bloom_filter(transfers, legs.select(*_EDGE_KEYS)),
        legs,
        _EDGE_KEYS,
        spread_by="moment",
    )
    return matched.selectExpr("payer AS from_acct", "payee AS to_acct", "moment")


def _restore_account_keys(
    trips: DataFrame, relays: Network, members: DataFrame
) -> DataFrame:
    """Map the numeric IDs in each ``route`` back to ledger account keys and count its ``flagged_members``."""
    route_accounts = trips.selectExpr(
        "route AS numbers", "trip", "posexplode(route) AS (place, acct)"
    )
    return (
        relays.attach(route_accounts, members, "acct", "numbers")
        .groupBy("numbers", "trip")
        .agg(
            F.expr("sort_array(collect_list(struct(place, name))).name AS route"),
            F.expr("int(sum(label)) AS flagged_members"),
        )
    )


def _build_hourly_index(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build two per-edge indexes: timestamps (``moments``) by ``hour``, and each hour's first one (``openings``).

    Regardless of transfer volume, array sizes are bounded by the seconds in an hour or the hours in the ledger.
    """
    hourly_index = materialize(
        transfers.groupBy(*_EDGE_KEYS, _hour_bucket("moment")).agg(
            F.collect_set("moment").alias("moments")
        )
    )
    return hourly_index, materialize(
        hourly_index.groupBy(*_EDGE_KEYS).agg(
            F.collect_list(F.array_min("moments")).alias("openings")
        )
    )


def _find_fastest_trips(
    routes: DataFrame, transfers: DataFrame, max_seconds: int
) -> DataFrame:
    """Find each route's fastest trip by greedily extending every first-leg transfer with the next one on each leg.

    A trip starts no later than ``ends`` and finishes no earlier than ``begins``, which bounds its timestamps.
    """
    hourly_index, edge_index = _build_hourly_index(transfers)
    arrivals, arrival_count = materialize_with_count(
        _with_leg_accounts(routes, 0)
        .join(hourly_index, _EDGE_KEYS)
        .withColumn("now", F.explode("moments"))
        .where(
            F.col("now").between(
                F.col("begins") - max_seconds, F.col("ends") + max_seconds
            )
        )
        .selectExpr("route", "now", "now <= ends AS can_start")
    )
    # Every rotation of a cycle is a route, so the join keys of any leg also occur among the arrivals' leg 1 keys.
    # The hot keys of leg 1 can therefore be reused for all three legs, which then share one shuffle of each index.
    pending = _with_leg_accounts(arrivals, 1).select("*", _hour_bucket("now"))
    hot_edges = (
        HotKeys.of(pending, *_EDGE_KEYS) if can_be_skewed(arrival_count) else HotKeys()
    )
    hot_hours = (
        HotKeys.of(pending, *_EDGE_KEYS, "hour") if hot_edges.hashes else HotKeys()
    )

    trips = arrivals.where("can_start").selectExpr("route", "now", "now AS start")
    next_timestamp = "array_min(filter(concat(openings, coalesce(moments, array())), later -> later > now))"
    for leg in (1, 2, 3):
        pending = _with_leg_accounts(trips, leg).select("*", _hour_bucket("now"))
        pending = hot_edges.join(
            pending, edge_index, _EDGE_KEYS, spread_by="route", how="left"
        )
        pending = hot_hours.join(
            pending, hourly_index, [*_EDGE_KEYS, "hour"], spread_by="route", how="left"
        )
        # Among trips that reach the same transfer, only the one with the latest start can be the fastest.
        trips = (
            pending.selectExpr(
                "route",
                f"if(size(route) > {leg}, {next_timestamp}, now) AS now",
                "start",
            )
            .where(F.col("now") - F.col("start") <= max_seconds)
            .groupBy("route", "now")
            .agg(F.max("start").alias("start"))
        )
    return trips.groupBy("route").agg(
        F.expr("min(struct(now - start, start, now)) AS trip")
    )


def _with_leg_accounts(routes: DataFrame, leg: int) -> DataFrame:
    payer, payee = (f"route[{index} % size(route)]" for index in (leg, leg + 1))
    return routes.selectExpr("*", f"{payer} AS from_acct", f"{payee} AS to_acct")


def _hour_bucket(seconds_col: str) -> Column:
    return F.floor(F.col(seconds_col) / _SECONDS_PER_HOUR).alias("hour")
