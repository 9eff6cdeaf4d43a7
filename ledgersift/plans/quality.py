"""Jobs that report on input data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import quality
from ledgersift.operators.features import nullable_account_features
from ledgersift.operators.scoring import build_input_report
from ledgersift.plans.common import DataFolder
from ledgersift.schemas import FILE_COLUMNS
from ledgersift.sources.inputs import require_paths
from ledgersift.sources.tables import read_table, table_path


def validate_input_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column completeness, failing if a ledger, alert or score-list file lacks a required column.

    Returns one row per table and required column. Nulls and non-finite amounts count as missing.
    """
    require_paths(spark, *[table_path(data_dir, name) for name in FILE_COLUMNS])
    return quality.compute_column_completeness(
        {name: read_table(spark, data_dir, name) for name in FILE_COLUMNS}
    )


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, malformed, late and duplicate rows in each daily load.

    Returns one row per ``load_day``. A row is late if it arrives two or more days after its ``txn_date``, and a
    duplicate if an earlier row has the same five ledger values. A row can fail several checks.
    """
    return quality.compute_ledger_quality(read_table(spark, data_dir, "transfers"))


def repeated_account_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate account keys in the alerts or the score list, which would cause join fan-out.

    Returns one row per ``source`` list and account, with its row count (``copies``) and an ``is_sender`` flag.
    """
    data = DataFolder(spark, data_dir)
    return quality.find_duplicate_accounts(
        _load_account_lists(data), data.table("transfers")
    )


def account_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many alerts and requests refer to accounts with no outgoing transfers, and therefore no features.

    Returns one row per ``source`` list and ``status``. Such alerts are excluded from training; such requests are
    scored with all-zero features.
    """
    data = DataFolder(spark, data_dir)
    return quality.compute_list_coverage(
        _load_account_lists(data), data.table("transfers")
    )


def scoring_input_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring input checks without raising on failure, and count the imputed model inputs.

    Returns one row per feature, with request counts. ``passed`` means that the score list is not empty and all of the
    feature's scaled inputs are finite.
    """
    data = DataFolder(spark, data_dir)
    nullable_features = nullable_account_features(data.table("transfers"))
    return build_input_report(
        data.table("score_list"), nullable_features, data.current_model().scaler
    )


def _load_account_lists(data: DataFolder) -> dict[str, DataFrame]:
    return {name: data.table(name) for name in ("alerts", "score_list")}
