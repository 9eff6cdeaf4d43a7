"""DuckDB SQL equivalents of the effectiveness jobs."""

from ledgersift.plans.features_sql import FLAGGED
from ledgersift.plans.incremental_sql import FEATURE_SNAPSHOTS
from ledgersift.plans.network_sql import RULE_FLAGS
from ledgersift.plans.scoring_sql import SAVED_MODEL_SCORES, scores_sql

_LABELLED_SCORES = (
    f"SELECT *, (acct IN {FLAGGED})::INT AS label FROM ({SAVED_MODEL_SCORES})"
)
_SNAPSHOT_SCORES = scores_sql(
    f"SELECT * REPLACE (struct_pack(snapshot_day, acct) AS acct) FROM ({FEATURE_SNAPSHOTS})"
)

RULE_EFFECTIVENESS = f"""
SELECT rule, count(*) FILTER (fired = 1) AS hits, count(*) FILTER (fired = 1 AND flagged) AS flagged_hits,
       count(*) FILTER (fired = 1 AND flagged AND rules_hit = 1) AS caught_alone,
       flagged_hits / nullif(hits, 0) AS precision, flagged_hits / nullif(sum(flagged::INT), 0) AS recall,
       precision / nullif(avg(flagged::INT), 0) AS lift
FROM (SELECT *, acct IN {FLAGGED} AS flagged FROM ({RULE_FLAGS}))
UNPIVOT (fired FOR rule IN (daily_volume, mostly_night, new_recipients, flagged_contact))
GROUP BY rule
"""

SCORE_CALIBRATION = f"""
SELECT model_id, least(floor(10 * score) + 1, 10)::INT AS band, count(*) AS accounts, avg(score) AS mean_score,
       avg(label) AS flagged_share
FROM ({_LABELLED_SCORES}) GROUP BY ALL
"""

REVIEW_CAPACITY_YIELD = f"""
SELECT model_id, percent / 100 AS share, score AS least_score, reviewed, caught, caught / reviewed AS precision,
       caught / nullif(positives, 0) AS recall
FROM (
    SELECT *, row_number() OVER down AS place, count(*) OVER down AS reviewed, (sum(label) OVER down)::BIGINT AS caught,
           count(*) OVER whole AS accounts, sum(label) OVER whole AS positives, unnest([1, 2, 5, 10, 20, 50]) AS percent
    FROM ({_LABELLED_SCORES})
    WINDOW whole AS (PARTITION BY model_id), down AS (PARTITION BY model_id ORDER BY score DESC))
WHERE place = (accounts * percent + 99) // 100
"""

ALERT_LEAD_TIME = f"""
SELECT acct, min(alert_day) AS first_alert_day, min(snapshot_day) AS warned_day,
       first_alert_day::BIGINT - warned_day AS lead_days
FROM alerts LEFT JOIN (SELECT unnest(acct) FROM ({_SNAPSHOT_SCORES}) WHERE prediction = 1) USING (acct)
WHERE acct IS NOT NULL AND alert_day IS NOT NULL GROUP BY acct
"""
