"""DuckDB SQL equivalents of the explanation jobs."""

from ledgersift.plans.features_sql import ACCOUNT_FEATURES, FLAGGED
from ledgersift.plans.preparation_sql import FEATURE_NAMES, STRATIFIED_SPLIT
from ledgersift.plans.scoring_sql import (
    CURRENT_MODEL,
    CURRENT_SCORES,
    scaled_inputs_sql,
)

# Compute Shapley values from the definition by summing over all 256 feature subsets, encoded as bitmasks.
# A leaf contributes to a subset unless the account fails one of its split conditions on a feature in that subset.
_SHAPLEY_VALUES = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({scaled_inputs_sql(ACCOUNT_FEATURES, CURRENT_MODEL)}),
bits AS (SELECT feature, 1 << (row_number() OVER (ORDER BY feature) - 1) AS bit FROM {FEATURE_NAMES}),
tree_nodes AS (SELECT unnest(nodes, recursive := true) FROM {CURRENT_MODEL}),
climb AS (
    SELECT tree, node AS leaf, leaf_value, node, cover, feature, cut, NULL::BOOLEAN AS goes_left, 1::DOUBLE AS share
    FROM tree_nodes WHERE feature IS NULL
    UNION ALL
    SELECT climb.tree, leaf, climb.leaf_value, up.node, up.cover, up.feature, up.cut, up.left_node = climb.node,
           climb.cover / up.cover
    FROM climb JOIN tree_nodes up ON up.tree = climb.tree AND climb.node IN (up.left_node, up.right_node)),
worth AS MATERIALIZED (
    SELECT tree, leaf, known, leaf_value * product(if(known & bit > 0, 1, share)) AS worth
    FROM (SELECT *, unnest(range(256)) AS known FROM climb LEFT JOIN bits USING (feature))
    GROUP BY tree, leaf, known, leaf_value),
failures AS MATERIALIZED (
    SELECT acct, tree, leaf, bit_or(bit) AS used, bit_or(if((x < cut) = goes_left, 0, bit)) AS failed
    FROM climb JOIN bits USING (feature) JOIN inputs USING (feature) GROUP BY ALL),
effects AS MATERIALIZED (
    SELECT tree, leaf, failed, feature,
           sum(worth * if(known & bit > 0, 1, -1) * factorial(bit_count(known & ~bit))
               * factorial(7 - bit_count(known & ~bit)) / factorial(8)) AS phi
    FROM (SELECT DISTINCT tree, leaf, used, failed FROM failures)
    JOIN worth USING (tree, leaf) JOIN bits ON used & bit > 0
    WHERE known & failed = 0 GROUP BY ALL)
SELECT acct, feature, value, coalesce(phi, 0) AS phi,
       (SELECT base_margin FROM {CURRENT_MODEL}) + (SELECT sum(worth) FROM worth WHERE known = 0) AS base_value
FROM inputs LEFT JOIN (
    SELECT acct, feature, sum(phi) AS phi FROM failures JOIN effects USING (tree, leaf, failed) GROUP BY ALL
) USING (acct, feature)
"""

GAIN_IMPORTANCE = """
SELECT model_id, feature, count(*) AS splits, avg(gain) AS mean_gain,
       (row_number() OVER (PARTITION BY model_id ORDER BY avg(gain) DESC, feature))::INT AS gain_rank
FROM (SELECT model_id, unnest(nodes, recursive := true) FROM saved_models)
WHERE feature IS NOT NULL GROUP BY model_id, feature
"""

FEATURE_ATTRIBUTIONS = f"""
SELECT acct, feature, phi, base_value
FROM ({_SHAPLEY_VALUES}) JOIN ({STRATIFIED_SPLIT}) USING (acct) WHERE split = 'train'
"""

ATTRIBUTION_RANK = f"""
SELECT feature, avg(abs(phi)) AS mean_abs_phi,
       (row_number() OVER (ORDER BY avg(abs(phi)) DESC, feature))::INT AS shap_rank
FROM {FEATURE_NAMES} LEFT JOIN ({FEATURE_ATTRIBUTIONS}) USING (feature) GROUP BY feature
"""

REVIEW_QUEUE = f"""
WITH queue AS MATERIALIZED (
    SELECT acct, score, (row_number() OVER (ORDER BY score DESC, acct))::INT AS risk_rank
    FROM ({CURRENT_SCORES}) WHERE acct NOT IN {FLAGGED} QUALIFY risk_rank <= 100)
SELECT acct, risk_rank, score, feature AS top_feature, phi AS top_phi, value AS top_value
FROM queue JOIN ({_SHAPLEY_VALUES}) USING (acct)
QUALIFY row_number() OVER (PARTITION BY acct ORDER BY phi DESC, feature) = 1
"""
