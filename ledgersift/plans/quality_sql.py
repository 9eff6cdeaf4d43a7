"""DuckDB SQL reference queries for the input data quality jobs."""

from ledgersift.plans.features_sql import ACCOUNTS, LEDGER, SENDERS, NULLABLE_FEATURES
from ledgersift.plans.preparation_sql import unpivot_features_sql
from ledgersift.plans.scoring_sql import CURRENT_MODEL

_ACCOUNT_LISTS = "(SELECT 'alerts' AS source, acct FROM alerts UNION ALL SELECT 'score_list', acct FROM score_list)"

VALIDATE_INPUT_TABLES = f"""
SELECT source, column_name, row_count, row_count - present AS missing_values, present > 0 AS has_values
FROM (
    SELECT 'transfers' AS source, unnest(['from_acct', 'to_acct', 'txn_amt', 'txn_date', 'txn_time']) AS column_name,
           count(*) AS row_count,
           unnest([count(from_acct), count(to_acct), count(amount), count(txn_date), count(txn_time)]) AS present
    FROM ({LEDGER})
    UNION ALL SELECT 'alerts', 'acct', count(*), count(acct) FROM alerts
    UNION ALL SELECT 'score_list', 'acct', count(*), count(acct) FROM score_list)
"""

LEDGER_QUALITY_REPORT = f"""
SELECT load_day, count(*) AS row_count,
       count(*) - count(from_acct) AS null_senders, count(*) - count(to_acct) AS null_recipients,
       count(*) - count(txn_date) AS null_days, count(*) - count(amount) AS missing_amounts,
       count(*) - count(txn_hour) AS bad_times, count(*) FILTER (load_day::BIGINT - txn_date >= 2) AS late_rows,
       count(*) FILTER (copy > 1) AS repeated_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY from_acct, to_acct, txn_amt, txn_date, txn_time ORDER BY load_day) AS copy
    FROM ({LEDGER}))
GROUP BY load_day
"""

REPEATED_ACCOUNT_KEYS = f"""
SELECT source, acct, count(*) AS copies, acct IN {SENDERS} AS is_sender
FROM {_ACCOUNT_LISTS} WHERE acct IS NOT NULL GROUP BY source, acct HAVING copies > 1
"""

ACCOUNT_COVERAGE = f"""
SELECT source, status, count(*) AS row_count, count(DISTINCT acct) AS accounts,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
FROM (
    SELECT *, CASE WHEN acct IS NULL THEN 'null_key' WHEN acct IN {SENDERS} THEN 'sender'
                   WHEN acct IN {ACCOUNTS} THEN 'receive_only' ELSE 'unknown' END AS status
    FROM {_ACCOUNT_LISTS})
GROUP BY source, status
"""

_REQUEST_FEATURES = f"SELECT *, txn_count IS NOT NULL AS known FROM score_list LEFT JOIN ({NULLABLE_FEATURES}) USING (acct)"

SCORING_INPUT_CHECKS = f"""
SELECT feature, count(known) AS requests, count(*) FILTER (NOT known) AS unknown_accounts,
       count(*) FILTER (known AND value IS NULL) AS undefined_values,
       count(known) FILTER (isfinite((coalesce(value, 0) - mean) / scale) IS NOT TRUE) AS bad_inputs,
       requests > 0 AND bad_inputs = 0 AS passed
FROM (SELECT unnest(scaler, recursive := true) FROM {CURRENT_MODEL})
LEFT JOIN ({unpivot_features_sql(_REQUEST_FEATURES)}) USING (feature)
GROUP BY feature
"""
