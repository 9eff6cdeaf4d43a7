"""DuckDB SQL reference queries for the splitting and preprocessing jobs."""

from ledgersift.plans.features_sql import (
    ACCOUNT_FEATURES,
    FLAGGED,
    SENDERS,
    NULLABLE_FEATURES,
    format_per_feature,
)


def stratified_split_sql(labelled_accounts: str) -> str:
    """Build a query that adds a stratified train/test ``split`` column to the labelled accounts."""
    return f"""
    SELECT * EXCLUDE (place, places, flagged_places),
           if(place <= if(label = 1, flagged_places, places - flagged_places), 'test', 'train') AS split
    FROM (
        SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('42:' || acct), acct) AS place,
               (count(*) OVER () + 4) // 5 AS places,
               (2 * places * sum(label) OVER () + count(*) OVER ()) // (2 * count(*) OVER ()) AS flagged_places
        FROM ({labelled_accounts}))
    """


def unpivot_features_sql(accounts: str) -> str:
    """Build a query that unpivots the features to one row per account and ``feature``, with its ``value``."""
    return f"""
    SELECT * EXCLUDE ({format_per_feature("{0}")}),
           unnest([{format_per_feature("'{0}'")}]) AS feature, unnest([{format_per_feature("{0}::DOUBLE")}]) AS value
    FROM ({accounts})
    """


FEATURE_NAMES = f"""(SELECT unnest([{format_per_feature("'{0}'")}]) AS feature)"""
STRATIFIED_SPLIT = stratified_split_sql(
    f"SELECT acct, (acct IN {FLAGGED})::INT AS label FROM {SENDERS}"
)
SPLIT_VALUES = unpivot_features_sql(
    f"FROM ({ACCOUNT_FEATURES}) JOIN ({STRATIFIED_SPLIT}) USING (acct)"
)
TRAINING_VALUES = f"FROM {FEATURE_NAMES} LEFT JOIN (FROM ({SPLIT_VALUES}) WHERE split = 'train') USING (feature)"
SKEWNESS = "CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END"
_PIVOT_COLUMNS = format_per_feature("max(result) FILTER (feature = '{0}') AS {0}")

CLASS_WEIGHT = f"""
SELECT count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label = 1) AS positives,
       if(positives = 0, 1, negatives / positives) AS positive_weight
FROM ({STRATIFIED_SPLIT}) WHERE split = 'train'
"""

MEDIAN_IMPUTE = f"""
SELECT acct, split, {_PIVOT_COLUMNS}, count(*) FILTER (value IS NULL)::INT AS imputed
FROM (
    SELECT *, coalesce(value, median(value) FILTER (split = 'train') OVER (PARTITION BY feature), 0) AS result
    FROM ({unpivot_features_sql(f"FROM ({NULLABLE_FEATURES}) JOIN ({STRATIFIED_SPLIT}) USING (acct)")}))
GROUP BY acct, split
"""

FIT_PREPROCESSOR = f"""
SELECT feature, median(value) AS median, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM ({TRAINING_VALUES}) GROUP BY feature
"""

PREPROCESS_FEATURES = f"""
SELECT acct, label, split, {_PIVOT_COLUMNS}
FROM (SELECT *, (value - mean) / scale AS result FROM ({SPLIT_VALUES}) JOIN ({FIT_PREPROCESSOR}) USING (feature))
GROUP BY acct, label, split
"""

LOG_TRANSFORM_SKEWED = f"""
WITH skews AS (SELECT feature, {SKEWNESS} AS skew FROM ({TRAINING_VALUES}) GROUP BY feature)
SELECT acct, split, {_PIVOT_COLUMNS}
FROM (
    SELECT *, if(abs(skew) > 2, sign(value) * ln(1 + abs(value)), value) AS result
    FROM ({SPLIT_VALUES}) JOIN skews USING (feature))
GROUP BY acct, split
"""
