"""DuckDB SQL reference queries for the network jobs."""

from ledgersift.plans.features_sql import ACCOUNT_FEATURES, ACCOUNTS, FLAGGED, LEDGER
from ledgersift.plans.scoring_sql import CURRENT_SCORES


def _counterparties_sql(transfers: str) -> str:
    return f"""(
    SELECT from_acct AS acct, to_acct AS other, true AS sends, txn_amt FROM {transfers} WHERE from_acct != to_acct
    UNION ALL SELECT to_acct, from_acct, false, txn_amt FROM {transfers} WHERE from_acct != to_acct)
    """


def _connected_components_sql(accounts: str, transfers: str) -> str:
    """Build a recursive CTE that propagates the minimum account ID along edges until convergence."""
    return f"""
    components(acct, component) USING KEY (acct) AS (
        SELECT DISTINCT acct, acct FROM {accounts}
        UNION ALL
        SELECT known.acct, min(changed.component)
        FROM components changed JOIN {_counterparties_sql(transfers)} links USING (acct)
        JOIN recurring.components known ON known.acct = links.other AND changed.component < known.component
        GROUP BY known.acct)
    """


HIGH_VOLUME_DAYS = f"""
SELECT from_acct AS acct, txn_date, count(*) AS row_count, sum(amount) AS amount
FROM ({LEDGER}) ledger WHERE from_acct IS NOT NULL AND txn_date IS NOT NULL
GROUP BY from_acct, txn_date HAVING count(*) > 50 AND sum(ledger.amount) > 1000000
"""

FLAGGED_NEIGHBOURS = f"""
SELECT acct, acct IN {FLAGGED} AS is_flagged,
       count(DISTINCT other) FILTER (sends) AS flagged_recipients,
       count(DISTINCT other) FILTER (NOT sends) AS flagged_senders,
       round(coalesce(sum(txn_amt) FILTER (sends AND isfinite(txn_amt)), 0), 2) AS amount_to_flagged,
       round(coalesce(sum(txn_amt) FILTER (NOT sends AND isfinite(txn_amt)), 0), 2) AS amount_from_flagged
FROM {_counterparties_sql("transfers")} WHERE other IN {FLAGGED} GROUP BY acct
"""

HOPS_TO_FLAGGED = f"""
WITH RECURSIVE reached(acct, hops, nearest_flagged) USING KEY (acct) AS (
    SELECT DISTINCT acct, 0, acct FROM {FLAGGED}
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_flagged)
    FROM reached JOIN {_counterparties_sql("transfers")} USING (acct)
    WHERE other NOT IN (SELECT acct FROM recurring.reached) GROUP BY other)
SELECT acct, hops, nearest_flagged FROM {ACCOUNTS} LEFT JOIN reached USING (acct)
"""

ACCOUNT_COMPONENTS = f"""
WITH RECURSIVE {_connected_components_sql(ACCOUNTS, "transfers")}
SELECT acct, component, count(*) OVER (PARTITION BY component) AS members,
       count(*) FILTER (flagged) OVER (PARTITION BY component) AS flagged_members
FROM (SELECT *, acct IN {FLAGGED} AS flagged FROM components)
"""

SUSPICIOUS_GROUPS = f"""
WITH RECURSIVE suspects AS MATERIALIZED (
    FROM (FROM {FLAGGED} UNION SELECT acct FROM ({CURRENT_SCORES}) WHERE prediction = 1)),
inner_transfers AS MATERIALIZED (
    FROM transfers WHERE from_acct != to_acct AND from_acct IN (FROM suspects) AND to_acct IN (FROM suspects)),
{_connected_components_sql(_counterparties_sql("inner_transfers"), "inner_transfers")}
SELECT component AS first_acct, count(DISTINCT acct) AS members,
       count(DISTINCT acct) FILTER (flagged) AS flagged_members,
       count(from_acct) AS inner_rows, round(coalesce(sum(txn_amt) FILTER (isfinite(txn_amt)), 0), 2) AS inner_amount
FROM (SELECT *, acct IN {FLAGGED} AS flagged FROM components) LEFT JOIN inner_transfers ON from_acct = acct
GROUP BY component
"""

RULE_FLAGS = f"""
WITH debuts AS (
    SELECT to_acct, min(txn_date) AS debut
    FROM (SELECT unnest([from_acct, to_acct]) AS to_acct, txn_date FROM transfers) GROUP BY to_acct),
newcomers AS (
    SELECT from_acct AS acct, count(DISTINCT to_acct) AS newcomers
    FROM transfers JOIN debuts USING (to_acct) WHERE txn_date = debut GROUP BY from_acct)
SELECT *, daily_volume + mostly_night + new_recipients + flagged_contact AS rules_hit
FROM (
    SELECT acct, (acct IN (SELECT acct FROM ({HIGH_VOLUME_DAYS})))::INT AS daily_volume,
           (night_ratio > 0.8)::INT AS mostly_night,
           (out_degree > 20 AND 2 * coalesce(newcomers, 0) > out_degree)::INT AS new_recipients,
           (acct IN (SELECT acct FROM ({FLAGGED_NEIGHBOURS})))::INT AS flagged_contact
    FROM ({ACCOUNT_FEATURES}) LEFT JOIN newcomers USING (acct))
"""

ROUND_TRIP_TRANSFERS = f"""
WITH moves AS MATERIALIZED (
    SELECT DISTINCT from_acct AS payer, to_acct AS payee, moment FROM ({LEDGER})
    WHERE from_acct != to_acct AND amount > 0 AND moment IS NOT NULL),
pairs AS MATERIALIZED (SELECT DISTINCT payer, payee FROM moves),
paths AS MATERIALIZED (
    SELECT p.payer AS a, p.payee AS b, q.payee AS c FROM pairs p JOIN pairs q ON q.payer = p.payee WHERE a != c),
routes AS MATERIALIZED (
    SELECT a, b, c, c AS d, a AS after_c FROM paths JOIN pairs ON payer = c AND payee = a
    UNION ALL
    SELECT p.a, p.b, p.c, q.b, q.b FROM paths p JOIN paths q ON q.a = p.c AND q.c = p.a WHERE p.b != q.b),
trips AS (
    SELECT a, b, c, d, one.moment AS began, coalesce(four.moment, if(c = d, three.moment, NULL)) AS ended
    FROM routes JOIN moves one ON one.payer = a AND one.payee = b
    ASOF JOIN moves two ON two.payer = b AND two.payee = c AND one.moment < two.moment
    ASOF JOIN moves three ON three.payer = c AND three.payee = after_c AND two.moment < three.moment
    ASOF LEFT JOIN moves four ON four.payer = after_c AND four.payee = a AND three.moment < four.moment)
SELECT a AS first_acct, b AS second_acct, c AS third_acct, d AS last_acct, if(c = d, 3, 4) AS members,
       (a IN {FLAGGED})::INT + (b IN {FLAGGED})::INT + (c IN {FLAGGED})::INT + (c != d AND d IN {FLAGGED})::INT
           AS flagged_members,
       trip[2] AS start_moment, trip[3] AS end_moment
FROM (SELECT a, b, c, d, min([ended - began, began, ended]) AS trip FROM trips
      WHERE ended - began <= 30 * 86400 GROUP BY a, b, c, d)
"""
