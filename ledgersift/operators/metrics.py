"""Exact classification metrics for any DataFrame with a 0/1 ``label`` and a ``score``.

``by`` lists the grouping columns, such as the model or the split. Each group is evaluated separately.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersift.functions.statistics import log_loss, ratio_or_zero, sigmoid
from ledgersift.functions.trees import margin, staged_margins
from ledgersift.model import DEFAULT_THRESHOLD, ModelBundle
from ledgersift.operators.ordering import running_totals
from ledgersift.sources.tables import create_small_dataframe
from ledgersift.sources.workspace import rolling_table, short_lived_tables

ROUNDS_PER_BLOCK = 200

# Candidate decision thresholds: 0.10 to 0.90 in steps of 0.05.
THRESHOLDS = tuple(0.1 + 0.05 * step for step in range(17))

# With scores sorted descending, count the positives ranked above each negative. Ties count as half.
AUC = """try_divide(sum(negatives * (positives_so_far - positives / 2)),
                    double(sum(positives)) * sum(negatives)) AS auc"""
_MEAN_LOSS = "try_divide(sum(loss), sum(positives + negatives)) AS log_loss"


def score_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct score with its ``positives``, ``negatives`` and total log ``loss``."""
    counts = scored.groupBy(*by, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    loss = F.col("positives") * log_loss(F.lit(True)) + F.col("negatives") * log_loss(
        F.lit(False)
    )
    return counts.withColumn("loss", loss)


def auc_and_log_loss(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute unbinned ``auc`` and mean ``log_loss``. AUC counts ties as half and is null if a class is missing."""
    ranked = running_totals(
        score_counts(scored, by), by, F.desc("score"), ["positives"]
    )
    return ranked.groupBy(*by).agg(F.expr(AUC), F.expr(_MEAN_LOSS))


def roc_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, numbered from the highest, with the counts and rates at or above it."""
    counts = score_counts(scored, by).drop("loss").withColumn("points", F.lit(1))
    return running_totals(
        counts, by, F.desc("score"), ["points", "positives", "negatives"]
    ).selectExpr(
        *by,
        "points_so_far AS point",
        "score",
        "positives_so_far AS tp",
        "negatives_so_far AS fp",
        "try_divide(positives_so_far, positives_total) AS tpr",
        "try_divide(negatives_so_far, negatives_total) AS fpr",
    )


def threshold_sweep(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix and F1 at each candidate threshold in one pass, without shuffling scores."""
    return (
        _sweep_thresholds(scored, by)
        .selectExpr(*by, "best", "inline(steps)")
        .withColumn("is_best", F.expr("step = best.step AND best.f1 > 0"))
        .drop("best")
    )


def best_threshold(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``best_threshold`` (the lowest candidate that maximises F1, or 0.5 if every F1 is 0) and ``best_f1``."""
    return _sweep_thresholds(scored, by).select(*by, *_best_threshold_columns())


def evaluation_summary(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, AUC, log loss, accuracy and F1 at ``score > 0.5``, and the best threshold in one scan."""
    ranked = running_totals(
        score_counts(scored, by), by, F.desc("score"), ["positives"]
    )
    totals = ranked.groupBy(*by).agg(
        F.expr(AUC),
        F.expr(_MEAN_LOSS),
        F.expr(
            f"struct({_confusion_matrix_expr(f'score > {DEFAULT_THRESHOLD}D')}) AS plain"
        ),
        _threshold_metrics(),
    )
    return _with_best_threshold(totals).select(
        *by,
        F.expr("plain.tp + plain.fp + plain.fn + plain.tn AS accounts"),
        F.expr("plain.tp + plain.fn AS positives"),
        "auc",
        "log_loss",
        F.expr(
            "try_divide(plain.tp + plain.tn, plain.tp + plain.fp + plain.fn + plain.tn) AS accuracy"
        ),
        "plain.f1",
        *_best_threshold_columns(),
    )


def classification_report(predictions: DataFrame) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus summary rows, from a 0/1 ``prediction``."""
    counts = predictions.selectExpr(
        "count(*) AS total",
        *[f"count_if(label = {k}) AS support{k}" for k in (0, 1)],
        *[f"count_if(prediction = {k}) AS predicted{k}" for k in (0, 1)],
        *[f"count_if(label = {k} AND prediction = {k}) AS correct{k}" for k in (0, 1)],
    )
    metrics = {}
    for k in (0, 1):
        correct = F.col(f"correct{k}")
        predicted = F.col(f"predicted{k}")
        support = F.col(f"support{k}")
        metrics[f"precision{k}"] = ratio_or_zero(correct, predicted)
        metrics[f"recall{k}"] = ratio_or_zero(correct, support)
        metrics[f"f{k}"] = ratio_or_zero(2 * correct, predicted + support)
        metrics[f"share{k}"] = ratio_or_zero(support, "total")
    return counts.withColumns(metrics).selectExpr("""stack(5,
            '0', precision0, recall0, f0, support0,
            '1', precision1, recall1, f1, support1,
            'accuracy', NULL, NULL, coalesce(try_divide(correct0 + correct1, total), 0D), total,
            'macro avg', (precision0 + precision1) / 2, (recall0 + recall1) / 2, (f0 + f1) / 2, total,
            'weighted avg', precision0 * share0 + precision1 * share1, recall0 * share0 + recall1 * share1,
                f0 * share0 + f1 * share1, total
        ) AS (entry, precision, recall, f1, support)""")


def learning_curve(
    accounts: DataFrame, bundle: ModelBundle, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``auc`` and ``log_loss`` after each boosting round."""
    return _evaluate_by_round(
        accounts, bundle, by, lambda staged: auc_and_log_loss(staged, [*by, "round_no"])
    )


def loss_curve(accounts: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Compute ``log_loss`` after each boosting round (null for empty input). Unlike AUC, this shuffles no scores."""
    loss = F.avg(log_loss(F.col("label") == 1)).alias("log_loss")
    losses = dict(
        _evaluate_by_round(
            accounts, bundle, (), lambda staged: staged.groupBy("round_no").agg(loss)
        ).collect()
    )
    curve = [
        (bundle.model_id, round_no, losses.get(round_no))
        for round_no in range(1, bundle.trees + 1)
    ]
    return create_small_dataframe(
        accounts.sparkSession, curve, "model_id bigint, round_no int, log_loss double"
    )


def with_model_placeholders(
    scored: DataFrame, bundles: Sequence[ModelBundle]
) -> DataFrame:
    """Append a null placeholder row per model so models without scores still get a result. Metrics are unaffected."""
    placeholders = [(bundle.model_id, None, None) for bundle in bundles]
    return scored.select("model_id", "label", "score").union(
        create_small_dataframe(
            scored.sparkSession,
            placeholders,
            "model_id bigint, label int, score double",
        )
    )


def replay_early_stopping(curves: DataFrame, patience: int) -> DataFrame:
    """Replay early stopping on each ``model_id``'s curve of ``round_no`` and ``log_loss``.

    Boosting stops ``patience`` rounds after the last strict improvement. Lower losses after that point
    are ignored, since a real training run would not have reached them.
    """
    model_window = Window.partitionBy("model_id")
    round_window = model_window.orderBy("round_no")
    previous_best = F.min("log_loss").over(
        round_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    improved = F.coalesce(F.col("log_loss") < previous_best, F.isnotnull("log_loss"))
    should_stop = F.col("round_no") - F.col("best_round") >= patience
    return (
        curves.withColumn("improved_at", F.when(improved, F.col("round_no")))
        .withColumn("best_round", F.max("improved_at").over(round_window))
        .withColumn(
            "stop", F.min(F.when(should_stop, F.col("round_no"))).over(model_window)
        )
        .withColumn("seen", F.expr("stop IS NULL OR round_no <= stop"))
        .groupBy("model_id")
        .agg(
            F.expr("max(round_no) AS trees"),
            F.expr("max(best_round) FILTER (WHERE seen) AS best_round"),
            F.expr("min(log_loss) FILTER (WHERE seen) AS best_log_loss"),
            F.expr("max(round_no) FILTER (WHERE seen) AS stop_round"),
            F.expr("count(stop) > 0 AS stopped"),
        )
    )


def _evaluate_by_round(
    accounts: DataFrame,
    bundle: ModelBundle,
    keep: Sequence[str],
    metric_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``metric_fn`` to the labelled accounts' ``score`` at each ``round_no`` and collect its small result.

    Rounds are processed in blocks, each resuming from the previous block's margins, so neither executor
    memory nor the intermediate tables grow with the number of trees.
    """
    spark, metric_rows = accounts.sparkSession, []
    state = accounts.select(
        *keep, "label", *bundle.features, F.lit(bundle.base_margin).alias("margin")
    )
    with rolling_table(spark) as checkpoint:
        for round_offset, block in bundle.blocks(ROUNDS_PER_BLOCK):
            margins = F.posexplode(staged_margins(block, F.col("margin"))).alias(
                "done", "margin"
            )
            staged = state.select(*keep, "label", margins).withColumns(
                {
                    "round_no": F.col("done") + round_offset + 1,
                    "score": sigmoid("margin"),
                }
            )
            with short_lived_tables(spark):
                block_metrics = metric_fn(staged)
                metric_rows += block_metrics.collect()
            if round_offset + block.trees < bundle.trees:
                state = checkpoint(
                    state.withColumn("margin", margin(block, F.col("margin")))
                )
    return create_small_dataframe(spark, metric_rows, block_metrics.schema.toDDL())


def _confusion_matrix_expr(positive_condition: str) -> str:
    """Build the SQL aggregates tp, fp, fn, tn and f1 over the ``positives`` and ``negatives`` columns."""
    tp, fp = (
        f"zeroifnull(sum(if({positive_condition}, {count}, 0)))"
        for count in ("positives", "negatives")
    )
    positives = "zeroifnull(sum(positives))"
    negatives = "zeroifnull(sum(negatives))"
    return (
        f"{tp} AS tp, {fp} AS fp, {positives} - {tp} AS fn, {negatives} - {fp} AS tn, "
        f"coalesce(try_divide(2 * {tp}, {tp} + {fp} + {positives}), 0D) AS f1"
    )


def _threshold_metrics() -> Column:
    steps = [
        f"struct({step} AS step, {threshold}D AS threshold, {_confusion_matrix_expr(f'score >= {threshold}D')})"
        for step, threshold in enumerate(THRESHOLDS)
    ]
    return F.expr(f"array({', '.join(steps)}) AS steps")


def _sweep_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = scored.selectExpr(
        *by, "score", "label AS positives", "1 - label AS negatives"
    )
    return _with_best_threshold(counts.groupBy(*by).agg(_threshold_metrics()))


def _with_best_threshold(sweeps: DataFrame) -> DataFrame:
    return sweeps.withColumn(
        "best",
        F.expr("reduce(steps, steps[0], (best, s) -> if(s.f1 > best.f1, s, best))"),
    )


def _best_threshold_columns() -> list[Column]:
    return [
        F.expr(
            f"if(best.f1 > 0, best.threshold, {DEFAULT_THRESHOLD}D) AS best_threshold"
        ),
        F.expr("best.f1 AS best_f1"),
    ]
