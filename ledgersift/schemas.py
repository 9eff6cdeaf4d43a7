"""Input table schemas and model feature names."""

FEATURES = (
    "txn_amt_mean",
    "txn_amt_max",
    "txn_amt_std",
    "txn_count",
    "night_ratio",
    "txn_per_day",
    "out_degree",
    "in_degree",
)

# Required columns and their types for each kind of input CSV file.
FILE_COLUMNS = {
    "transfers": {
        "from_acct": "string",
        "to_acct": "string",
        "txn_amt": "double",
        "txn_date": "int",
        "txn_time": "string",
    },
    "alerts": {"acct": "string"},
    "score_list": {"acct": "string"},
}

TABLES = {
    "transfers": (
        "from_acct string, to_acct string, txn_amt double, txn_date int, txn_time string, "
        "currency string, load_day int"
    ),
    "alerts": "acct string, alert_day int",
    # A score list may include a placeholder label. It is omitted from the schema so that no job can read it.
    "score_list": "acct string",
    "csv_files": "file_id bigint, kind string, load_day int, csv_text string",
    "saved_models": (
        "model_id bigint, saved_at timestamp, threshold double, base_margin double, "
        "scaler array<struct<feature string, median double, mean double, scale double>>, "
        "nodes array<struct<tree int, node int, feature string, cut double, left_node int, "
        "right_node int, gain double, leaf_value double, cover double>>"
    ),
}
