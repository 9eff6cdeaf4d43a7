"""Jobs that split the accounts and preprocess their features for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.operators import box_cox, preprocessing, sampling, training
from ledgersift.operators.checks import require_no_missing_values
from ledgersift.operators.features import nullable_account_features
from ledgersift.operators.sampling import filter_train_rows
from ledgersift.plans.common import DataFolder, resolve_output_folder
from ledgersift.schemas import FEATURES
from ledgersift.stores.tables import publish


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a deterministic 80/20 train/test split of the senders, stratified by label.

    Returns one row per sender: ``acct``, ``label`` and ``split``, which is 'train' or 'test'.
    """
    return DataFolder(spark, data_dir).split_senders()


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training senders to three shuffled folds, stratified by label."""
    return sampling.stratified_folds(
        filter_train_rows(DataFolder(spark, data_dir).split_senders())
    ).drop("split")


def class_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive class weight that balances flagged and unflagged training senders.

    Returns one row: ``negatives``, ``positives`` and their ratio, ``positive_weight``.
    """
    return training.compute_class_weight(
        filter_train_rows(DataFolder(spark, data_dir).split_senders())
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values with the training medians instead of zeros.

    Returns one row per sender across both splits; ``imputed`` is the number of imputed values in the row.
    """
    data = DataFolder(spark, data_dir)
    accounts = data.split(nullable_account_features(data.table("transfers")))
    medians = preprocessing.compute_feature_medians(filter_train_rows(accounts))
    return preprocessing.impute(accounts, medians).select(
        "acct", "split", *FEATURES, "imputed"
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each feature's median, mean and scale on the training set, and save them for scoring."""
    scaler = preprocessing.fit_preprocessor(
        filter_train_rows(DataFolder(spark, data_dir).split_features())
    )
    return publish(
        preprocessing.scaler_to_table(spark, scaler),
        f"{resolve_output_folder(spark, output_dir)}/preprocessor",
    )


def preprocess_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise every sender's features using training set statistics."""
    accounts = DataFolder(spark, data_dir).split_features()
    scaled = preprocessing.preprocess(
        accounts, preprocessing.fit_scaler(filter_train_rows(accounts))
    )
    return require_no_missing_values(
        scaled.select("acct", "label", "split", *FEATURES), FEATURES
    )


def log_transform_skewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the features that are highly skewed in the training set."""
    accounts = DataFolder(spark, data_dir).split_features()
    transformed = preprocessing.log_transform(
        accounts, preprocessing.find_skewed_features(filter_train_rows(accounts))
    )
    return transformed.selectExpr(
        "acct", "split", *[f"double({name}) AS {name}" for name in FEATURES]
    )


def box_cox_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Box-Cox exponent of each highly skewed feature and report its skewness after the transform.

    Returns one row per feature whose absolute training skewness exceeds 2. Negative values are clipped to 0.
    """
    train = filter_train_rows(DataFolder(spark, data_dir).split_features())
    return box_cox.fit_box_cox(train, preprocessing.find_skewed_features(train))
