"""Model evaluation reports on held-out incidents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import metrics, sketches
from beatbook.sources import formats, tables
from beatbook.workspace import output_folder

# Hypothetical arrest rates after a policy or budget change.
ARREST_SHARE_SCENARIOS = {"optimistic": 0.4, "pessimistic": 0.1}


def model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the models by exact AUC-ROC, AUC-PR, accuracy and weighted F1, and flag the one with the best AUC-PR."""
    output_root = output_folder(spark, output_dir, "model_comparison")
    evaluation = metrics.evaluate(tables.holdout_scores(spark, data_dir)).drop(
        "positives"
    )
    comparison = formats.store(
        metrics.with_best_model_flag(evaluation),
        f"{output_root}/model_comparison.parquet",
    )
    formats.write_report(
        comparison, f"{output_root}/model_comparison", order_by=["model"]
    )
    return comparison


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, with the recall and precision of both classes."""
    return metrics.compute_confusion_matrix(tables.holdout_scores(spark, data_dir))


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC and precision-recall curves, with one point per distinct score."""
    return metrics.curve_points(tables.holdout_scores(spark, data_dir))


def shift_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress-test AUC-PR under higher and lower arrest rates, and under a uniform distribution of offence types."""
    return metrics.evaluate_under_shift(
        tables.holdout_scores(spark, data_dir), ARREST_SHARE_SCENARIOS, "primary_type"
    )


def threshold_tuning(
    spark: SparkSession, data_dir: str, miss_costs: Sequence[int] = (1, 3, 10)
) -> DataFrame:
    """Find each model's minimum-cost threshold for each false-negative to false-positive cost ratio."""
    return metrics.find_min_cost_thresholds(
        tables.holdout_scores(spark, data_dir), miss_costs
    )


def review_queue(spark: SparkSession, data_dir: str, length: int = 100) -> DataFrame:
    """Select the most uncertain predictions per model and district for manual review."""
    return metrics.select_most_uncertain(
        tables.holdout_scores(spark, data_dir), ["model", "district"], length
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by year, district and offence type to identify underperforming segments."""
    return metrics.segment_metrics(
        tables.holdout_scores(spark, data_dir), ["year", "district", "primary_type"]
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check calibration by comparing predicted probabilities with observed rates in ten bins."""
    return metrics.compute_calibration(tables.holdout_scores(spark, data_dir))


def priority_gains(
    spark: SparkSession, data_dir: str, top_percents: Sequence[int] = (1, 5, 10, 20, 50)
) -> DataFrame:
    """Compute cumulative gains: the arrests captured by prioritizing only the highest-scored incidents."""
    return metrics.compute_cumulative_gains(
        tables.holdout_scores(spark, data_dir), top_percents
    )


def approx_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each model's AUC-ROC and AUC-PR to within ``tolerance``, without shuffling its scores."""
    return sketches.bounded_auc(tables.holdout_scores(spark, data_dir), tolerance)
