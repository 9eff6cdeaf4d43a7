"""DuckDB SQL equivalents of the feature jobs, reading from views named after the input tables."""

from ledgersift.schemas import FEATURES


def format_per_feature(template: str) -> str:
    """Format the template with each feature name as ``{0}`` and join the results with commas."""
    return ", ".join(template.format(name) for name in FEATURES)


def ledger_sql(source: str) -> str:
    """Build a query that adds ``amount`` (null unless finite), ``txn_hour``, ``is_night`` and ``moment``."""
    return f"""
    SELECT *, clock[1] AS txn_hour, coalesce(clock[1] < 6 OR clock[1] >= 22, false)::INT AS is_night,
           txn_date::BIGINT * 86400 + clock[1] * 3600 + clock[2] * 60 + clock[3] AS moment
    FROM (
        SELECT *, CASE WHEN isfinite(txn_amt) THEN txn_amt END AS amount,
               TRY_CAST(string_split(txn_time, ':') AS INT[]) AS parts,
               CASE WHEN regexp_full_match(txn_time, '[0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?')
                         AND parts[1] < 24 AND parts[2] < 60 AND parts[3] < 60 THEN parts END AS clock
        FROM {source})
    """


def nullable_features_sql(source: str) -> str:
    """Build a query for the eight features of each sender in ``source``, leaving undefined values null."""
    return f"""
    WITH ledger AS ({ledger_sql(source)}),
    paid AS (SELECT to_acct AS payee, count(DISTINCT from_acct) AS payers FROM ledger GROUP BY to_acct)
    SELECT from_acct AS acct, avg(amount) AS txn_amt_mean, max(amount) AS txn_amt_max,
           stddev_samp(amount) * (min(amount) != max(amount))::INT AS txn_amt_std, count(amount) AS txn_count,
           avg(is_night) AS night_ratio, count(*) / (max(txn_date)::BIGINT - min(txn_date) + 1) AS txn_per_day,
           count(DISTINCT to_acct) AS out_degree, coalesce(max(payers), 0) AS in_degree
    FROM ledger LEFT JOIN paid ON payee = from_acct WHERE from_acct IS NOT NULL GROUP BY from_acct
    """


def account_features_sql(source: str) -> str:
    """Build a query for the eight features of each sender in ``source``, filling undefined values with 0."""
    return f"SELECT acct, {ZERO_FILLED_COLUMNS} FROM ({nullable_features_sql(source)})"


ZERO_FILLED_COLUMNS = format_per_feature("coalesce({0}, 0) AS {0}")
LEDGER = ledger_sql("transfers")
FLAGGED = "(SELECT acct FROM alerts WHERE acct IS NOT NULL)"
SENDERS = (
    "(SELECT DISTINCT from_acct AS acct FROM transfers WHERE from_acct IS NOT NULL)"
)
ACCOUNTS = (
    f"(FROM {SENDERS} UNION SELECT to_acct FROM transfers WHERE to_acct IS NOT NULL)"
)
NULLABLE_FEATURES = nullable_features_sql("transfers")
ACCOUNT_FEATURES = account_features_sql("transfers")

TRANSFER_NIGHT_FLAGS = (
    f"SELECT from_acct, to_acct, txn_date, txn_time, txn_hour, is_night FROM ({LEDGER})"
)

AMOUNT_STATS = f"SELECT acct, txn_amt_mean, txn_amt_max, txn_amt_std, txn_count FROM ({NULLABLE_FEATURES})"

TIME_STATS = f"""
SELECT from_acct AS acct, count(*) AS row_count, avg(is_night) AS night_ratio,
       max(txn_date)::BIGINT - min(txn_date) + 1 AS day_span, row_count / day_span AS txn_per_day
FROM ({LEDGER}) WHERE from_acct IS NOT NULL GROUP BY from_acct
"""

ACCOUNT_DEGREES = f"""
SELECT acct,
       (SELECT count(DISTINCT to_acct) FROM transfers WHERE from_acct = acct) AS out_degree,
       (SELECT count(DISTINCT from_acct) FROM transfers WHERE to_acct = acct) AS in_degree
FROM {ACCOUNTS}
"""

LABEL_ACCOUNTS = (
    f"SELECT *, (acct IN {FLAGGED})::INT AS label FROM ({ACCOUNT_FEATURES})"
)

LOOKUP_FEATURES = f"""
SELECT score_list.acct, txn_count IS NOT NULL AS known, {ZERO_FILLED_COLUMNS}
FROM score_list LEFT JOIN ({ACCOUNT_FEATURES}) features ON features.acct = score_list.acct
"""
