"""DuckDB SQL equivalents of the diagnostic jobs."""

from ledgersift.plans.explanation_sql import ATTRIBUTION_RANK
from ledgersift.plans.features_sql import ACCOUNT_FEATURES, account_features_sql
from ledgersift.plans.preparation_sql import (
    FEATURE_NAMES,
    SKEWNESS,
    SPLIT_VALUES,
    TRAINING_VALUES,
    unpivot_features_sql,
)


def _binned_values_sql(values_query: str) -> str:
    return f"""
    SELECT *, min(value) OVER (PARTITION BY feature) AS lo, max(value) OVER (PARTITION BY feature) AS hi,
           CASE WHEN lo = hi THEN 1
                WHEN lo < hi THEN least(50, floor(50 * (value - lo) / (hi - lo)) + 1) END::INT AS bin
    FROM ({values_query})
    """


def _ks_test_sql(values_query: str, group_col: str, group_a: str, group_b: str) -> str:
    ecdf = "count(*) FILTER ({0} = '{1}') OVER upwards / nullif(count(*) FILTER ({0} = '{1}') OVER whole, 0)"
    return f"""
    SELECT feature, n_{group_a}, n_{group_b}, ks_stat,
           CASE WHEN scaled < 0.2 OR series > 1 THEN 1 WHEN series < 1e-300 THEN 0 ELSE series END AS ks_pvalue
    FROM (
        SELECT *, 2 * list_sum([(-1) ** (k - 1) * exp(-2 * k * k * scaled * scaled) FOR k IN range(1, 101)]) AS series
        FROM (
            SELECT feature, count(*) FILTER ({group_col} = '{group_a}') AS n_{group_a},
                   count(*) FILTER ({group_col} = '{group_b}') AS n_{group_b}, max(distance) AS ks_stat,
                   sqrt(nullif(n_{group_a} * n_{group_b}, 0) / (n_{group_a} + n_{group_b})) AS root,
                   (root + 0.12 + 0.11 / root) * ks_stat AS scaled
            FROM (
                SELECT *, abs({ecdf.format(group_col, group_a)} - {ecdf.format(group_col, group_b)}) AS distance
                FROM {FEATURE_NAMES} LEFT JOIN ({values_query}) USING (feature)
                WINDOW whole AS (PARTITION BY feature), upwards AS (PARTITION BY feature ORDER BY round(value, 6)))
            GROUP BY feature))
    """


def _period_features_sql(period: str, min_age_days: int, max_age_days: int) -> str:
    age_expr = "(SELECT max(txn_date) FROM transfers)::BIGINT - txn_date"
    period_transfers = (
        f"(FROM transfers WHERE {age_expr} BETWEEN {min_age_days} AND {max_age_days})"
    )
    return f"SELECT '{period}' AS period, * FROM ({account_features_sql(period_transfers)})"


FEATURE_SKEWNESS = f"""
SELECT feature, count(value) AS accounts, {SKEWNESS} AS skewness FROM ({TRAINING_VALUES}) GROUP BY feature
"""

CLASS_MEDIANS = f"""
SELECT feature, median(value) FILTER (label = 1) AS median_pos, median(value) FILTER (label = 0) AS median_neg,
       abs(median_pos - median_neg) / (abs(median_neg) + 1e-6) AS median_diff_ratio
FROM ({TRAINING_VALUES}) GROUP BY feature
"""

KS_DRIFT = _ks_test_sql(SPLIT_VALUES, "split", "train", "test")

PERIOD_DRIFT = _ks_test_sql(
    unpivot_features_sql(
        f"{_period_features_sql('earlier', 30, 59)} UNION ALL {_period_features_sql('recent', 0, 29)}"
    ),
    "period",
    "earlier",
    "recent",
)

DIAGNOSE_FEATURES = f"""
SELECT feature, round(skew, 2) AS skewness, round(ratio, 4) AS median_diff_ratio, shap_rank, round(p, 4) AS ks_pvalue,
       CASE WHEN abs(skew) > 2 THEN 'transform' WHEN ratio < 0.05 AND shap_rank > 10 THEN 'remove'
            WHEN shap_rank <= 5 AND p >= 0.01 THEN 'keep' WHEN p < 0.01 THEN 'overfit_risk' ELSE 'neutral'
       END AS suggestion,
       concat_ws(chr(10),
           'Feature: ' || feature,
           'Skewness: ' || coalesce(printf('%.2f', skew), 'undefined'),
           'Distance between class medians: ' || coalesce(printf('%.2f%%', 100 * ratio), 'undefined'),
           'Attribution rank: ' || shap_rank,
           'Train/test drift p-value: ' || coalesce(printf('%.4f', p), 'undefined'),
           'Suggestion: ' || suggestion) AS report
FROM (SELECT feature, skewness AS skew FROM ({FEATURE_SKEWNESS}))
JOIN (SELECT feature, median_diff_ratio AS ratio FROM ({CLASS_MEDIANS})) USING (feature)
JOIN (SELECT feature, ks_pvalue AS p FROM ({KS_DRIFT})) USING (feature)
JOIN ({ATTRIBUTION_RANK}) USING (feature)
"""

MONITOR_ACCOUNT_FEATURES = f"""
WITH binned AS MATERIALIZED ({_binned_values_sql(unpivot_features_sql(ACCOUNT_FEATURES))})
SELECT x.feature AS x_feature, y.feature AS y_feature, x.bin AS x_bin, y.bin AS y_bin, count(*) AS accounts
FROM binned x JOIN binned y USING (acct)
WHERE x.feature = y.feature AND (x.feature LIKE 'txn_amt%' OR x.feature LIKE '%degree')
   OR x.feature || ' ' || y.feature IN ('txn_amt_mean txn_amt_max', 'txn_amt_mean txn_amt_std',
       'txn_amt_max txn_amt_std', 'txn_per_day night_ratio', 'out_degree in_degree')
GROUP BY ALL
"""

FEATURE_HISTOGRAM = f"""
WITH binned AS MATERIALIZED ({_binned_values_sql(TRAINING_VALUES)})
SELECT feature, bin, grid.lo + (bin - 1) * (grid.hi - grid.lo) / 50 AS bin_low,
       grid.lo + bin * (grid.hi - grid.lo) / 50 AS bin_high, count(value) AS accounts
FROM (SELECT *, unnest(range(1, 51))::INT AS bin FROM (SELECT DISTINCT feature, lo, hi FROM binned)) grid
LEFT JOIN binned USING (feature, bin) GROUP BY ALL
"""

FEATURE_DENSITY = f"""
WITH observed AS MATERIALIZED ({SPLIT_VALUES}),
grid AS (
    SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 199 AS x
    FROM (
        SELECT feature, split, min(value) AS lo, max(value) AS hi, stddev_samp(value) * count(*) ** -0.2 AS h,
               unnest(range(200))::INT AS point
        FROM observed GROUP BY feature, split HAVING lo < hi))
SELECT feature, split, point, x, if(estimate < 1e-12 / h, 0, estimate) AS density, h AS bandwidth
FROM (
    SELECT feature, split, point, x, h, avg(exp(-(((x - value) / h) ** 2) / 2)) / (h * sqrt(2 * pi())) AS estimate
    FROM grid JOIN observed USING (feature, split) GROUP BY feature, split, point, x, h)
"""

CLASS_BOX_STATS = f"""
SELECT feature, label, count(*) AS accounts, q[1] AS q1, q[2] AS median, q[3] AS q3,
       least(q[1], min(value) FILTER (value BETWEEN low AND high)) AS whisker_low,
       greatest(q[3], max(value) FILTER (value BETWEEN low AND high)) AS whisker_high,
       count(*) FILTER (value < low) AS outliers_low, count(*) FILTER (value > high) AS outliers_high
FROM (
    SELECT *, quantile_cont(value, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature, label) AS q,
           q[1] - 1.5 * (q[3] - q[1]) - 1e-9 AS low, q[3] + 1.5 * (q[3] - q[1]) + 1e-9 AS high
    FROM ({TRAINING_VALUES}) WHERE label IS NOT NULL)
GROUP BY feature, label, q
"""

WRITE_FEATURE_EVIDENCE = f"""
SELECT feature, 'density' AS chart, split AS series, point, x, density AS y FROM ({FEATURE_DENSITY})
UNION ALL SELECT feature, 'histogram', 'train', bin, bin_low, accounts FROM ({FEATURE_HISTOGRAM})
UNION ALL
SELECT feature, 'box', label::VARCHAR, unnest([1, 2, 3, 4, 5]), unnest([whisker_low, q1, median, q3, whisker_high]),
       unnest([outliers_low, NULL, NULL, NULL, outliers_high])
FROM ({CLASS_BOX_STATS})
"""

DEGREE_PROFILE = f"""
SELECT DISTINCT out_degree, in_degree, count(*) OVER (PARTITION BY out_degree, in_degree) AS accounts,
       count(*) OVER (PARTITION BY out_degree) AS out_accounts, count(*) OVER (PARTITION BY in_degree) AS in_accounts
FROM ({ACCOUNT_FEATURES})
"""
