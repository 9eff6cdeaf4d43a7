"""DuckDB SQL reference queries for the CSV ingestion jobs."""

from ledgersift.functions.csv_fields import NULL_VALUES
from ledgersift.plans.features_sql import account_features_sql
from ledgersift.plans.preparation_sql import stratified_split_sql

_FILE_CTES = r"""
lines AS (
    SELECT file_id, kind, number, line, list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
    FROM (
        SELECT file_id, kind, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
        FROM (SELECT *, regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS parts
              FROM csv_files))),
files AS (
    SELECT file_id, csv_files.kind, csv_text = '' AS is_empty, fields AS names, list_filter(
               if(csv_files.kind = 'transfers', ['from_acct', 'to_acct', 'txn_amt', 'txn_date', 'txn_time'], ['acct']),
               lambda name: NOT list_contains(fields, name)) AS missing
    FROM csv_files JOIN lines USING (file_id)
    WHERE number = 1 AND csv_files.kind IN ('transfers', 'alerts', 'score_list')),
data_lines AS (SELECT file_id, fields FROM lines WHERE number > 1 AND line != ''),
records AS (FROM files JOIN data_lines USING (file_id) WHERE len(missing) = 0 AND len(fields) <= len(names))
"""


def _text_field_sql(column_name: str) -> str:
    field = f"fields[list_position(names, '{column_name}')]"
    return f"CASE WHEN {field} NOT IN {NULL_VALUES} THEN {field} END"


def _numeric_field_sql(column_name: str) -> str:
    decimal_pattern = r"^ *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?) *$"
    return f"TRY_CAST(regexp_extract({_text_field_sql(column_name)}, '{decimal_pattern}', 1) AS DOUBLE)"


VALIDATE_INPUT_FILES = f"""
WITH {_FILE_CTES}
SELECT file_id, kind,
       CASE WHEN is_empty THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       coalesce(array_to_string(missing, ','), '') AS missing_columns, count(fields) AS data_lines,
       count(*) FILTER (len(fields) > len(names)) AS long_lines,
       count(*) FILTER (len(fields) < len(names)) AS short_lines
FROM files LEFT JOIN data_lines USING (file_id) GROUP BY ALL
"""

READ_TRANSFER_FILES = f"""
WITH {_FILE_CTES}
SELECT file_id, {_text_field_sql("from_acct")} AS from_acct, {_text_field_sql("to_acct")} AS to_acct,
       CASE WHEN isfinite(amount) THEN amount END AS txn_amt,
       CASE WHEN day = floor(day) THEN TRY_CAST(day AS INT) END AS txn_date, {_text_field_sql("txn_time")} AS txn_time
FROM (SELECT *, {_numeric_field_sql("txn_amt")} AS amount, {_numeric_field_sql("txn_date")} AS day FROM records WHERE kind = 'transfers')
"""

READ_ACCOUNT_LIST_FILES = f"""
WITH {_FILE_CTES}
SELECT file_id, kind, {_text_field_sql("acct")} AS acct FROM records WHERE kind != 'transfers'
"""

BUILD_TRAINING_TABLE_FROM_FILES = stratified_split_sql(f"""
SELECT *, coalesce(acct IN (SELECT acct FROM ({READ_ACCOUNT_LIST_FILES}) WHERE kind = 'alerts'), false)::INT AS label
FROM ({account_features_sql(f"({READ_TRANSFER_FILES})")})
""")
