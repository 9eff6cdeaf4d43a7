"""Train class-weighted gradient-boosted trees with MLlib."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgersift.errors import DataCheckError
from ledgersift.functions.trees import scaled_input
from ledgersift.model import DEFAULT_THRESHOLD, ModelBundle, Scaler, TreeNode
from ledgersift.operators.metrics import (
    replay_early_stopping,
    learning_curve,
    loss_curve,
)
from ledgersift.settings import StoppingSettings, TreeSettings
from ledgersift.sources.workspace import new_scratch_path, get_shared_folder

_log = logging.getLogger(__name__)

# Each tree level runs a job over all partitions, so partitions should be few but small enough to cache. The partition
# count is sqrt(rows / _SINGLE_TASK_ROW_LIMIT), growing linearly once partitions reach _MAX_ROWS_PER_TASK.
_SINGLE_TASK_ROW_LIMIT = 2_500
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Accounts with a ``weight`` and the feature vector ``inputs``, plus the scaler used to build the vector."""

    rows: DataFrame
    scaler: Scaler

    def where(self, condition: Column) -> TrainingSet:
        """Filter the accounts, keeping the weights and scaling of the full training set."""
        return replace(self, rows=self.rows.where(condition))

    @contextmanager
    def kept(self) -> Iterator[TrainingSet]:
        """Cache the rows for all fits in the ``with`` block. Lost partitions are recomputed deterministically."""
        if self.rows.is_cached:
            yield self
            return
        try:
            self.rows.persist().count()
            yield self
        finally:
            self.rows.unpersist()


@dataclass(frozen=True)
class FittedModel:
    """A fitted MLlib model that scores inside the JVM and can be exported as a bundle."""

    ensemble: GBTClassificationModel
    scaler: Scaler

    def score(self, accounts: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and ``prediction``, which is 1 for a score above 0.5."""
        scored = self.ensemble.transform(
            accounts.withColumn("inputs", _input_vector(self.scaler))
        )
        return scored.select(
            *accounts.columns, vector_to_array("probability")[1].alias("score")
        ).withColumn("prediction", (F.col("score") > DEFAULT_THRESHOLD).cast("int"))

    def to_bundle(self, spark: SparkSession) -> ModelBundle:
        """Export the model as a bundle. MLlib exposes node statistics to Python only through its saved tables."""
        model_path = new_scratch_path(spark)
        self.ensemble.write().save(model_path)
        weights = self.ensemble.treeWeights
        node_rows = (
            spark.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
        nodes = sorted(self._node(row, weights[row.treeID]) for row in node_rows)
        return ModelBundle(self.scaler, tuple(nodes))

    def _node(self, row: Row, tree_weight: float) -> TreeNode:
        tree, cover = row.treeID + 1, row.impurityStats[0]
        if row.leftChild < 0:
            # MLlib's margin is half the log-odds.
            return TreeNode(
                tree,
                row.id,
                None,
                None,
                None,
                None,
                None,
                2 * tree_weight * row.prediction,
                cover,
            )
        # MLlib sends values <= its threshold left, so use the next float up as an exclusive bound.
        threshold = math.nextafter(row.split.leftCategoriesOrThreshold[0], math.inf)
        feature = self.scaler[row.split.featureIndex].feature
        gain = row.gain * cover
        return TreeNode(
            tree,
            row.id,
            feature,
            threshold,
            row.leftChild,
            row.rightChild,
            gain,
            None,
            cover,
        )


@dataclass(frozen=True)
class EarlyStoppedFit:
    """The trees trained up to the stopping round, and the round with the lowest validation loss.

    ``ended_by`` is 'patience', or 'max_rounds' if training hit the round limit and more trees might have helped.
    """

    grown: ModelBundle
    best_round: int
    ended_by: str
    validation: DataFrame

    @property
    def best(self) -> ModelBundle:
        """The model truncated to the best round, for use in prediction."""
        return self.grown.first_trees(self.best_round)

    def curve(self) -> DataFrame:
        """Return validation ``auc``, ``log_loss`` and ``is_best`` for each ``round_no`` up to the stopping round."""
        return learning_curve(self.validation, self.grown).withColumn(
            "is_best", F.col("round_no") == self.best_round
        )


def compute_class_weight(train: DataFrame) -> DataFrame:
    """Return one row with the class counts and the positive class weight that balances them (1 if no positives)."""
    counts = train.selectExpr(
        "count_if(label = 0) AS negatives", "count_if(label = 1) AS positives"
    )
    return counts.withColumn(
        "positive_weight", F.expr("coalesce(try_divide(negatives, positives), 1D)")
    )


def build_training_set(train: DataFrame, scaler: Scaler) -> TrainingSet:
    """Add class weights and scaled feature vectors to labelled accounts.

    MLlib samples rows per partition. Partitioning and sort order depend only on the data, never on the cluster, so
    the same seed samples the same rows everywhere.
    """
    stats = compute_class_weight(train).first()
    if not (stats.positives and stats.negatives):
        raise DataCheckError(
            f"training needs both labels, but has {stats.positives} flagged and {stats.negatives} other accounts"
        )
    num_rows = stats.positives + stats.negatives
    num_tasks = max(
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
        math.ceil(math.sqrt(num_rows / _SINGLE_TASK_ROW_LIMIT)),
    )
    weight = F.when(F.col("label") == 1, stats.positive_weight).otherwise(1.0)
    partitioned = train.repartition(num_tasks, "acct").sortWithinPartitions("acct")
    return TrainingSet(
        partitioned.withColumns({"weight": weight, "inputs": _input_vector(scaler)}),
        scaler,
    )


def fit(training: TrainingSet, settings: TreeSettings) -> FittedModel:
    """Train ``settings.trees`` gradient-boosted trees with logistic loss."""
    # MLlib truncates its lineage every ten trees, but only if the SparkContext has a checkpoint directory.
    get_shared_folder(training.rows.sparkSession)
    estimator = GBTClassifier(
        featuresCol="inputs",
        weightCol="weight",
        lossType="logistic",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.bins,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        minWeightFractionPerNode=settings.penalty_a / 100,
        minInfoGain=settings.penalty_b / 100,
        minInstancesPerNode=settings.leaf_accounts,
        seed=settings.seed,
    )
    return FittedModel(estimator.fit(training.rows), training.scaler)


def fit_with_early_stopping(
    training: TrainingSet,
    validation: DataFrame,
    settings: TreeSettings,
    stopping: StoppingSettings,
) -> EarlyStoppedFit:
    """Train until the log loss on the labelled ``validation`` accounts stops improving.

    MLlib supports neither patience nor warm starts, so the model is refitted with more trees until early stopping
    triggers or ``max_rounds`` is reached. In total, this trains fewer than twice as many trees as the final fit.
    """
    num_trees = _cap_tree_count(4 * stopping.patience, stopping)
    with training.kept():
        while True:
            bundle = fit(training, replace(settings, trees=num_trees)).to_bundle(
                validation.sparkSession
            )
            curve = loss_curve(validation, bundle)
            result = replay_early_stopping(curve, stopping.patience).first()
            if result.best_round is None:
                raise DataCheckError("early stopping needs validation accounts")
            if result.stopped or num_trees == stopping.max_rounds:
                break
            num_trees = estimate_next_tree_count(
                [row.log_loss for row in curve.collect()], stopping
            )
    if not result.stopped:
        _log.warning(
            "the fit reached max_rounds = %d before its patience ran out", num_trees
        )
    stop_reason = "patience" if result.stopped else "max_rounds"
    return EarlyStoppedFit(
        bundle.first_trees(result.stop_round),
        result.best_round,
        stop_reason,
        validation,
    )


def estimate_next_tree_count(
    losses: Sequence[float], stopping: StoppingSettings
) -> int:
    """Extrapolate the tree count at which the loss plateaus, at least doubling the last one, up to ``max_rounds``."""
    quarter = max(len(losses) // 4, 1)
    previous_gain = losses[-1 - 2 * quarter] - losses[-1 - quarter]
    last_gain = losses[-1 - quarter] - losses[-1]
    if last_gain <= 0:
        return _cap_tree_count(2 * len(losses), stopping)
    remaining_rounds = (
        quarter * last_gain / (previous_gain - last_gain)
        if previous_gain > last_gain
        else math.inf
    )
    return _cap_tree_count(
        max(2 * len(losses), len(losses) + remaining_rounds + stopping.patience),
        stopping,
    )


def _cap_tree_count(num_trees: float, stopping: StoppingSettings) -> int:
    return (
        stopping.max_rounds
        if num_trees > stopping.max_rounds // 2
        else math.ceil(num_trees)
    )


def _input_vector(scaler: Scaler) -> Column:
    return array_to_vector(F.array(*map(scaled_input, scaler)))
