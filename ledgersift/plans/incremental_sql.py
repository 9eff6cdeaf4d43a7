"""DuckDB SQL equivalents of the incremental jobs, each implemented as a full recompute."""

from ledgersift.plans.features_sql import (
    ACCOUNT_FEATURES,
    ZERO_FILLED_COLUMNS,
    account_features_sql,
)
from ledgersift.plans.scoring_sql import scores_sql

_EARLIER = "(FROM transfers WHERE load_day < (SELECT max(load_day) FROM transfers))"
_NEWEST = "(FROM transfers WHERE load_day = (SELECT max(load_day) FROM transfers))"


def _requested_scores_sql(source: str) -> str:
    requested_accounts = "(SELECT DISTINCT acct FROM score_list WHERE acct IS NOT NULL)"
    return scores_sql(
        f"SELECT acct, {ZERO_FILLED_COLUMNS} FROM {requested_accounts} LEFT JOIN ({account_features_sql(source)}) USING (acct)"
    )


UPSERT_ACCOUNT_FEATURES = f"""
SELECT *, CASE WHEN NOT EXISTS (FROM {_EARLIER} WHERE from_acct = acct) THEN 'inserted'
               WHEN acct IN (SELECT unnest([from_acct, to_acct]) FROM {_NEWEST}) THEN 'updated'
               ELSE 'kept' END AS merge_action
FROM ({ACCOUNT_FEATURES})
"""

REFRESH_PREDICTIONS = f"""
SELECT acct, earlier.score AS old_score, later.score AS new_score,
       earlier.prediction AS old_label, later.prediction AS new_label,
       CASE WHEN old_label < new_label THEN 'raised' WHEN old_label > new_label THEN 'cleared'
            ELSE 'same' END AS movement
FROM ({_requested_scores_sql(_EARLIER)}) earlier JOIN ({_requested_scores_sql("transfers")}) later USING (acct)
"""

FEATURE_SNAPSHOTS = f"""
SELECT snapshot_day, known.*,
       EXISTS (FROM alerts WHERE alerts.acct = known.acct AND alert_day <= snapshot_day)::INT AS label
FROM (SELECT DISTINCT load_day AS snapshot_day FROM transfers WHERE load_day % 30 = 0),
LATERAL ({account_features_sql("(FROM transfers WHERE load_day <= snapshot_day)")}) known
"""
