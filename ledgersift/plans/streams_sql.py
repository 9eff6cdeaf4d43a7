"""DuckDB SQL batch reference queries for the final results of the streaming jobs."""

from ledgersift.plans.features_sql import ACCOUNT_FEATURES
from ledgersift.plans.ingest_sql import READ_TRANSFER_FILES
from ledgersift.plans.network_sql import HIGH_VOLUME_DAYS
from ledgersift.plans.scoring_sql import SCORED_REQUESTS

STREAM_ACCOUNT_FEATURES = ACCOUNT_FEATURES
STREAM_DAILY_VOLUME_RULE = HIGH_VOLUME_DAYS
STREAM_SCORE_REQUESTS = SCORED_REQUESTS

STREAM_FILES_TO_LEDGER = f"""
SELECT txn_date, count(*) AS row_count, count(DISTINCT file_id) AS files, round(coalesce(sum(txn_amt), 0), 2) AS amount
FROM ({READ_TRANSFER_FILES}) GROUP BY txn_date
"""

STREAM_ACTIVITY_AFTER_ALERT = """
SELECT acct, first_alert_day, count(*) FILTER (from_acct = acct) AS sent_rows,
       count(*) FILTER (to_acct = acct) AS received_rows, max(txn_date) AS last_day
FROM (SELECT acct, min(alert_day) AS first_alert_day FROM alerts GROUP BY acct)
JOIN (SELECT *, unnest(list_distinct([from_acct, to_acct])) AS acct FROM transfers) USING (acct)
WHERE txn_date > first_alert_day GROUP BY acct, first_alert_day
"""
