"""DuckDB SQL reference queries for the scoring jobs."""

from ledgersift.plans.features_sql import ACCOUNT_FEATURES, LOOKUP_FEATURES
from ledgersift.plans.preparation_sql import unpivot_features_sql

CURRENT_MODEL = (
    "(FROM saved_models WHERE model_id = (SELECT max(model_id) FROM saved_models))"
)


def scaled_inputs_sql(accounts: str, models: str) -> str:
    """Build a query for the scaled value ``x`` per model, account and feature."""
    return f"""
    SELECT model_id, acct, feature, value, (value - mean) / scale AS x
    FROM ({unpivot_features_sql(accounts)}) JOIN (SELECT model_id, unnest(scaler, recursive := true) FROM {models}) USING (feature)
    """


def leaf_assignments_sql(accounts: str, models: str) -> str:
    """Build a query for each account's leaf in every tree of each model. The accounts must be distinct."""
    return f"""
    WITH RECURSIVE inputs AS MATERIALIZED ({scaled_inputs_sql(accounts, models)}),
    tree_nodes AS (SELECT model_id, unnest(nodes, recursive := true) FROM {models}),
    walk AS (
        SELECT model_id, acct, tree, node
        FROM (SELECT DISTINCT model_id, acct FROM inputs) JOIN tree_nodes USING (model_id) WHERE node = 0
        UNION ALL
        SELECT walk.model_id, walk.acct, tree, if(x < cut, left_node, right_node)
        FROM walk JOIN tree_nodes USING (model_id, tree, node)
        JOIN inputs ON inputs.model_id = walk.model_id AND inputs.acct IS NOT DISTINCT FROM walk.acct
                   AND inputs.feature = tree_nodes.feature)
    SELECT model_id, base_margin, threshold, acct, tree, leaf_value
    FROM walk JOIN tree_nodes USING (model_id, tree, node) JOIN {models} USING (model_id) WHERE feature IS NULL
    """


def scores_sql(accounts: str, models: str = CURRENT_MODEL) -> str:
    """Build a query for ``margin``, ``score`` and ``prediction`` per model and account. Accounts must be distinct."""
    return f"""
    SELECT model_id, acct, base_margin + sum(leaf_value ORDER BY tree) AS margin, 1 / (1 + exp(-margin)) AS score,
           (score >= threshold)::INT AS prediction
    FROM ({leaf_assignments_sql(accounts, models)}) GROUP BY model_id, acct, base_margin, threshold
    """


SAVED_MODEL_SCORES = scores_sql(ACCOUNT_FEATURES, "saved_models")
CURRENT_SCORES = scores_sql(ACCOUNT_FEATURES)
_REQUESTED_ACCOUNT_FEATURES = f"SELECT DISTINCT * FROM ({LOOKUP_FEATURES})"

SCORED_REQUESTS = f"""
SELECT requests.acct, known, model_id, score, prediction AS label
FROM ({LOOKUP_FEATURES}) requests JOIN ({scores_sql(_REQUESTED_ACCOUNT_FEATURES)}) scores ON scores.acct IS NOT DISTINCT FROM requests.acct
"""

SCORE_ACCOUNTS = f"SELECT acct, score, label, (score > 0.5)::INT AS default_label FROM ({SCORED_REQUESTS})"

COMPARE_MODEL_VERSIONS = f"""
WITH scores AS MATERIALIZED ({scores_sql(_REQUESTED_ACCOUNT_FEATURES, "saved_models")})
SELECT older.model_id, older.prediction AS old_label, newest.prediction AS new_label, count(*) AS accounts,
       avg(older.score) AS mean_old_score, avg(newest.score) AS mean_new_score
FROM scores older JOIN scores newest ON older.acct = newest.acct AND older.model_id < newest.model_id
WHERE newest.model_id = (SELECT max(model_id) FROM saved_models) GROUP BY ALL
"""
