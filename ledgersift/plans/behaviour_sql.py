"""DuckDB SQL reference queries for the behaviour jobs."""

from ledgersift.plans.features_sql import ACCOUNT_FEATURES, LEDGER

_SENT_TRANSFERS = (
    f"(SELECT from_acct AS acct, * FROM ({LEDGER}) WHERE from_acct IS NOT NULL)"
)

ROLLING_ACTIVITY = """
SELECT DISTINCT from_acct AS acct, txn_date,
       count(*) OVER (PARTITION BY from_acct, txn_date) AS count_1d,
       count(*) OVER (PARTITION BY from_acct ORDER BY txn_date::BIGINT RANGE 6 PRECEDING) AS count_7d,
       count(*) OVER (PARTITION BY from_acct ORDER BY txn_date::BIGINT RANGE 29 PRECEDING) AS count_30d
FROM transfers WHERE from_acct IS NOT NULL AND txn_date IS NOT NULL
"""

TRANSFER_GAPS = f"""
SELECT acct, count(moment) AS timed_rows, avg(gap) AS gap_mean, min(gap) AS gap_min, max(gap) AS gap_max
FROM (SELECT acct, moment, moment - lag(moment) OVER (PARTITION BY acct ORDER BY moment) AS gap FROM {_SENT_TRANSFERS})
GROUP BY acct
"""

LARGE_TRANSFER_BURSTS = f"""
SELECT * FROM (
    SELECT acct, moment AS end_moment, count(*) OVER last_hour AS burst_rows, sum(amount) OVER last_hour AS burst_amount
    FROM {_SENT_TRANSFERS} WHERE amount > 500000 AND moment IS NOT NULL
    WINDOW last_hour AS (PARTITION BY acct ORDER BY moment RANGE 3600 PRECEDING))
WHERE burst_rows >= 3 QUALIFY row_number() OVER (PARTITION BY acct ORDER BY burst_rows DESC, end_moment) = 1
"""

FAN_OUT_RUNS = f"""
SELECT acct, min(moment) AS start_moment, max(moment) AS end_moment, count(*) AS row_count,
       count(DISTINCT to_acct) FILTER (to_acct != acct) AS recipients, coalesce(sum(amount), 0) AS amount
FROM (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY acct ORDER BY moment) AS run
    FROM (SELECT *, moment - lag(moment) OVER (PARTITION BY acct ORDER BY moment) AS gap
          FROM {_SENT_TRANSFERS} WHERE moment IS NOT NULL))
GROUP BY acct, run HAVING recipients >= 5
"""

PEAK_HOUR_SHARE = f"""
WITH peaks AS (
    SELECT txn_hour FROM ({LEDGER}) WHERE txn_hour IS NOT NULL
    GROUP BY txn_hour ORDER BY count(*) DESC, txn_hour LIMIT 3)
SELECT acct, count(*) AS row_count, count(*) FILTER (txn_hour IN (FROM peaks)) AS peak_rows,
       peak_rows / row_count AS peak_share
FROM {_SENT_TRANSFERS} GROUP BY acct
"""

AMOUNT_PATTERNS = f"""
SELECT acct, txn_amt_min, large_share,
       CASE WHEN size < median(size) OVER () AND frequency > median(frequency) OVER () THEN 'small_frequent'
            WHEN size > median(size) OVER () AND frequency < median(frequency) OVER () THEN 'large_rare'
            ELSE 'other' END AS pattern
FROM (
    SELECT acct, min(amount) AS txn_amt_min, avg((amount > 500000)::INT) AS large_share, avg(amount) AS size,
           nullif(count(amount), 0) AS frequency
    FROM {_SENT_TRANSFERS} GROUP BY acct)
"""

SPLIT_PAYMENTS = """
SELECT from_acct, to_acct, txn_date, count(*) AS pieces, sum(txn_amt) AS amount, max(txn_amt) AS largest_piece
FROM transfers WHERE from_acct != to_acct AND txn_date IS NOT NULL AND txn_amt > 0 AND txn_amt <= 500000
GROUP BY ALL HAVING pieces >= 3 AND round(amount, 2) > 500000
"""

FOREIGN_CURRENCY_SHARE = f"""
SELECT acct, count(code) AS foreign_rows, count(code) / count(*) AS foreign_share, count(DISTINCT code) AS currencies,
       first(code ORDER BY uses DESC, code) AS top_currency
FROM (
    SELECT acct, nullif(nullif(upper(trim(currency, ' ')), 'LCY'), '') AS code,
           count(code) OVER (PARTITION BY acct, code) AS uses
    FROM {_SENT_TRANSFERS})
GROUP BY acct
"""

RECIPROCAL_SHARE = """
WITH pairs AS (SELECT DISTINCT from_acct, to_acct FROM transfers WHERE from_acct IS NOT NULL)
SELECT paid.from_acct AS acct, count(*) FILTER (paid.to_acct != paid.from_acct) AS recipients,
       count(*) FILTER (back.from_acct != paid.from_acct) AS mutual, mutual / greatest(recipients, 1) AS mutual_share
FROM pairs paid LEFT JOIN pairs back ON back.from_acct = paid.to_acct AND back.to_acct = paid.from_acct
GROUP BY paid.from_acct
"""

EXTENDED_ACCOUNT_FEATURES = f"""
WITH recency AS (
    SELECT from_acct AS acct, count(*) FILTER (age < 1) AS recent_1d, count(*) FILTER (age < 7) AS recent_7d,
           count(*) FILTER (age < 30) AS recent_30d
    FROM (SELECT from_acct, max(txn_date::BIGINT) OVER () - txn_date AS age FROM transfers) GROUP BY from_acct)
SELECT base.*, recent_1d, recent_7d, recent_30d,
       coalesce(gap_mean, 0) AS gap_mean, coalesce(gap_min, 0) AS gap_min, coalesce(gap_max, 0) AS gap_max, peak_share,
       coalesce(txn_amt_min, 0) AS txn_amt_min, coalesce(large_share, 0) AS large_share, foreign_share, mutual_share
FROM ({ACCOUNT_FEATURES}) base JOIN recency USING (acct) JOIN ({TRANSFER_GAPS}) USING (acct)
JOIN ({PEAK_HOUR_SHARE}) USING (acct) JOIN ({AMOUNT_PATTERNS}) USING (acct)
JOIN ({FOREIGN_CURRENCY_SHARE}) USING (acct) JOIN ({RECIPROCAL_SHARE}) USING (acct)
"""

PASS_THROUGH_SHARE = f"""
WITH RECURSIVE moves AS (FROM ({LEDGER}) WHERE from_acct IS DISTINCT FROM to_acct AND amount > 0),
days AS MATERIALIZED (
    SELECT acct, txn_date::BIGINT AS day, sum(inflow) AS inflow, sum(outflow) AS outflow,
           row_number() OVER (PARTITION BY acct ORDER BY txn_date) AS place
    FROM (SELECT to_acct AS acct, txn_date, amount AS inflow, 0 AS outflow FROM moves
          UNION ALL SELECT from_acct, txn_date, 0, amount FROM moves)
    WHERE acct IS NOT NULL AND txn_date IS NOT NULL GROUP BY acct, txn_date),
charged AS (
    SELECT *, 0::DOUBLE AS of_yesterday, least(inflow, outflow) AS of_today FROM days WHERE place = 1
    UNION ALL
    SELECT days.*, least(if(days.day = charged.day + 1, charged.inflow - of_today, 0), days.outflow) AS older,
           least(days.inflow, days.outflow - older)
    FROM charged JOIN days ON days.acct = charged.acct AND days.place = charged.place + 1)
SELECT acct, sum(inflow) AS received, sum(outflow) AS sent, sum(of_yesterday + of_today) AS forwarded,
       forwarded / received AS forwarded_share
FROM charged GROUP BY acct HAVING received > 0
"""
