"""Cross-validation and hyperparameter tuning with particle swarm optimisation."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, fields, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgersift.concurrency import run_concurrently
from ledgersift.errors import DataCheckError
from ledgersift.functions.statistics import checksum
from ledgersift.operators.metrics import auc_and_log_loss
from ledgersift.operators.training import TrainingSet, fit
from ledgersift.settings import SEARCH_BOUNDS, SearchSettings, TreeSettings
from ledgersift.sources.tables import create_small_dataframe
from ledgersift.sources.workspace import materialize, short_lived_tables
from ledgersift.stores.tables import BatchTable, compute_fingerprint

_log = logging.getLogger(__name__)

_SETTINGS = [
    f"{field.name} {'int' if isinstance(field.default, int) else 'double'}"
    for field in fields(TreeSettings)
]
_TRIALS = f"iteration int, particle int, {', '.join(_SETTINGS)}, auc double, accounts string, sketch array<double>"


class _TrainingSetFingerprint(NamedTuple):
    """Identifies a training set by a hash of accounts, labels and folds, and a randomly weighted sum per feature.

    Features are floating-point sums whose rounding depends on the ledger's row order, so they cannot be hashed.
    """

    accounts: str
    sketch: list[float]

    @classmethod
    def of(cls, training: TrainingSet) -> _TrainingSetFingerprint:
        feature_names = [entry.feature for entry in training.scaler]
        sums = [
            F.sum(F.xxhash64("acct") / 2.0**63 * F.asinh(name))
            for name in feature_names
        ]
        row_count, digest, *sketch = training.rows.agg(
            F.count("*"), checksum("acct", "label", "fold"), *sums
        ).first()
        return cls(
            compute_fingerprint(row_count, digest, feature_names),
            [value or 0.0 for value in sketch],
        )

    def matches(self, trial: Row) -> bool:
        return trial.accounts == self.accounts and np.allclose(
            trial.sketch, self.sketch, rtol=1e-10, atol=1e-9
        )


def cross_validate(
    training: TrainingSet, settings: TreeSettings, folds: int
) -> tuple[DataFrame, float | None]:
    """Score each ``fold`` with a model fitted on the other folds.

    Returns the out-of-fold scores with their ``fold_auc``, and the mean AUC across folds, which is
    None if any fold is missing a class.
    """
    spark = training.rows.sparkSession
    fold = F.col("fold")
    with training.kept():
        models = run_concurrently(
            spark,
            [partial(fit, training.where(fold != k), settings) for k in range(folds)],
        )
        fold_scores = [
            model.score(training.rows.where(fold == k))
            for k, model in enumerate(models)
        ]
        scored = materialize(
            reduce(DataFrame.unionByName, fold_scores).select(
                "acct", "label", "fold", "score"
            )
        )

    auc_by_fold = {
        row.fold: row.auc for row in auc_and_log_loss(scored, ["fold"]).collect()
    }
    aucs = [auc_by_fold.get(k) for k in range(folds)]
    mean_auc = None if None in aucs else sum(aucs) / folds
    return (
        scored.withColumn("fold_auc", F.lit(aucs).cast("array<double>")[fold]),
        mean_auc,
    )


def cross_validated_auc(
    training: TrainingSet, settings: TreeSettings, folds: int
) -> float | None:
    """Return the mean AUC from ``cross_validate``, discarding the scores."""
    with short_lived_tables(training.rows.sparkSession):
        return cross_validate(training, settings, folds)[1]


def particle_swarm_search(
    training: TrainingSet,
    base: TreeSettings,
    search: SearchSettings,
    trials_dir: str,
    objective: Callable[
        [TrainingSet, TreeSettings, int], float | None
    ] = cross_validated_auc,
) -> DataFrame:
    """Maximise cross-validated AUC by particle swarm optimisation (Kennedy and Eberhart, 1995); return the trials.

    Each trial is saved to ``trials_dir`` on completion. The search is deterministic given its seed and
    the trial results, so a rerun with the same data and directory replays saved trials without refitting.
    If the accounts, labels, folds or features differ, the saved trials are invalidated and the search restarts.
    The global best is updated between iterations, so the trials of an iteration can run concurrently.
    """
    spark = training.rows.sparkSession
    table = BatchTable(spark, trials_dir, _TRIALS)

    def run_trial(iteration: int, particle: int, settings: TreeSettings) -> float:
        if saved_trial := completed_trials.get((iteration, particle)):
            if any(
                saved_trial[name] != value for name, value in asdict(settings).items()
            ):
                raise DataCheckError(
                    f"{trials_dir} holds the trials of a search with other settings"
                )
            auc = saved_trial.auc
        else:
            auc = objective(training, settings, search.folds)
            record = create_small_dataframe(
                spark,
                [(iteration, particle, *asdict(settings).values(), auc, *fingerprint)],
                _TRIALS,
            )
            table.append(record, iteration * search.particles + particle)
        _log.info(
            "iteration %d, particle %d: AUC %s with %s",
            iteration,
            particle,
            auc,
            settings,
        )
        return -np.inf if auc is None else auc

    with training.kept():
        fingerprint = _TrainingSetFingerprint.of(training)
        completed_trials = {
            (row.iteration, row.particle): row for row in table.read().collect()
        }
        if not all(map(fingerprint.matches, completed_trials.values())):
            _log.warning(
                "the trials in %s are of other data, so the search starts afresh",
                trials_dir,
            )
            table.retract(since=0)
            completed_trials.clear()
        _run_swarm(spark, run_trial, base, search)
    return rank_trials(table.read().where(F.col("iteration") <= search.iterations))


def rank_trials(trials: DataFrame) -> DataFrame:
    """Add the running best AUC per particle and overall, and flag the best trial (the earliest on ties).

    Unpartitioned windows are safe here: the table has one row per trial regardless of ledger size.
    """
    rank_window = Window.orderBy(F.desc_nulls_last("auc"), "iteration", "particle")
    return trials.select(
        "iteration",
        "particle",
        *SEARCH_BOUNDS,
        "auc",
        F.max("auc")
        .over(Window.partitionBy("particle").orderBy("iteration"))
        .alias("particle_best"),
        F.max("auc").over(Window.orderBy("iteration")).alias("swarm_best"),
        (F.row_number().over(rank_window) == 1).alias("is_best"),
    )


def best_settings(ranked_trials: DataFrame, base: TreeSettings) -> TreeSettings:
    """Return ``base`` with the hyperparameters of the best trial applied."""
    return replace(
        base, **ranked_trials.where("is_best").select(*SEARCH_BOUNDS).first().asDict()
    )


def _run_swarm(
    spark: SparkSession,
    evaluate: Callable[[int, int, TreeSettings], float],
    base: TreeSettings,
    search: SearchSettings,
) -> None:
    """Run the swarm in the unit hypercube so that hyperparameters with different ranges share one scale."""
    rng = np.random.default_rng(search.seed)
    shape = (search.particles, len(search.bounds))
    positions, velocities = rng.random(shape), rng.uniform(-0.5, 0.5, shape)
    position_history, auc_history = [], []
    for iteration in range(search.iterations + 1):
        candidates = [
            _position_to_settings(position, base, search) for position in positions
        ]
        trials = [
            partial(evaluate, iteration, particle, settings)
            for particle, settings in enumerate(candidates, 1)
        ]
        position_history.append(positions)
        auc_history.append(run_concurrently(spark, trials, search.parallel_trials))

        personal_best, global_best = _best_positions(
            np.array(position_history), np.array(auc_history)
        )
        velocities = (
            search.inertia * velocities
            + search.own_pull * rng.random(shape) * (personal_best - positions)
            + search.swarm_pull * rng.random(shape) * (global_best - positions)
        )
        positions = np.clip(positions + velocities, 0, 1)


def _position_to_settings(
    position: np.ndarray, base: TreeSettings, search: SearchSettings
) -> TreeSettings:
    params = {
        name: float(np.interp(x, (0, 1), bounds))
        for (name, bounds), x in zip(search.bounds.items(), position)
    }
    settings = replace(base, trees=search.trees, **params)
    return replace(settings, max_depth=int(settings.max_depth))


def _best_positions(
    position_history: np.ndarray, auc_history: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the personal and global best positions from histories indexed by iteration and particle."""
    personal_best = position_history[
        auc_history.argmax(axis=0), np.arange(auc_history.shape[1])
    ]
    return (
        personal_best,
        position_history[np.unravel_index(auc_history.argmax(), auc_history.shape)],
    )
