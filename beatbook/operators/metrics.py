"""Binary classification metrics, computed from the scores of any number of models at once.

Scores are rows with a ``label`` of 0 or 1 and a ``probability``; rows with a null probability are ignored.
``by`` lists the grouping columns that identify a model or segment. Curves are exact, with one point per distinct
probability, and are accumulated in parallel even when all rows belong to one model.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.values import literal
from beatbook.operators.joins import skew_aware_join
from beatbook.operators.ordering import running_totals

DECISION_THRESHOLD = 0.5
MODEL_KEYS = ("model",)

CLASS_COUNTS = {"pos": "count_if(label = 1)", "neg": "count_if(label != 1)"}
HAS_BOTH_CLASSES = "max(pos_total) > 0 AND max(neg_total) > 0"
AUC_ROC_EXPR = "try_divide(sum(neg * (pos_so_far - pos / 2D)), CAST(max(pos_total) AS DOUBLE) * max(neg_total))"

# AUC values that agree to this many decimals differ only by floating-point summation order.
_TIE_DECIMALS = 12
_PREDICTED_POSITIVE = f"probability > {DECISION_THRESHOLD}D"
_CONFUSION_COUNTS = {
    "tp": f"sum(IF({_PREDICTED_POSITIVE}, pos, 0))",
    "fp": f"sum(IF({_PREDICTED_POSITIVE}, neg, 0))",
    "fn": f"sum(IF({_PREDICTED_POSITIVE}, 0, pos))",
    "tn": f"sum(IF({_PREDICTED_POSITIVE}, 0, neg))",
}


def prediction(probability: str = "probability") -> str:
    """Return the SQL expression for the predicted label. Exactly 0.5 is negative, and null stays null."""
    return f"CAST({probability} > {DECISION_THRESHOLD}D AS DOUBLE)"


def scored(scores: DataFrame) -> DataFrame:
    return scores.filter("probability IS NOT NULL")


def cumulative_class_counts(
    scores: DataFrame,
    by: Sequence[str] = MODEL_KEYS,
    aggregations: dict[str, str] = CLASS_COUNTS,
) -> DataFrame:
    """Count ``pos`` and ``neg`` rows per probability, with descending cumulative sums (``_so_far``) and totals (``_total``)."""
    return running_totals(
        scored(scores), by, "probability", aggregations, descending=True
    )


def auc_pr_expr(
    pos: str = "pos", neg: str = "neg", pos_weight: str = "1D", neg_weight: str = "1D"
) -> str:
    """Return the SQL expression for trapezoidal AUC-PR, extending the first precision value back to recall 0."""

    def precision_expr(tp: str, fp: str) -> str:
        return f"try_divide({pos_weight} * ({tp}), {pos_weight} * ({tp}) + {neg_weight} * ({fp}))"

    current = precision_expr(f"{pos}_so_far", f"{neg}_so_far")
    previous = precision_expr(f"{pos}_so_far - {pos}", f"{neg}_so_far - {neg}")
    return f"try_divide(sum({pos} * ({current} + coalesce({previous}, {current})) / 2), max({pos}_total))"


def _compute_auc_and_confusion(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    metric_exprs = {
        "auc_roc": AUC_ROC_EXPR,
        "auc_pr": f"IF({HAS_BOTH_CLASSES}, {auc_pr_expr()}, NULL)",
        **_CONFUSION_COUNTS,
    }
    return (
        cumulative_class_counts(scores, by)
        .groupBy(*by)
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()))
        .selectExpr("*", "tp + fp + fn + tn AS row_count", "tp + fn AS positives")
        .selectExpr("*", "(tp + tn) / row_count AS accuracy")
    )


def evaluate(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Compute AUC-ROC, AUC-PR, accuracy and support-weighted F1. The AUCs are null unless both classes are present."""

    def class_f1_expr(correct_column: str) -> str:
        return f"coalesce(try_divide(2 * {correct_column}, 2 * {correct_column} + fp + fn), 0D)"

    return _compute_auc_and_confusion(scores, by).selectExpr(
        *by,
        "row_count",
        "positives",
        "auc_roc",
        "auc_pr",
        "accuracy",
        f"({class_f1_expr('tp')} * (tp + fn) + {class_f1_expr('tn')} * (tn + fp)) / row_count AS f1",
    )


def with_best_model_flag(evaluation: DataFrame) -> DataFrame:
    """Flag the model with the highest AUC-PR as ``is_best``, breaking ties by model name."""
    rank_expr = f"row_number() OVER (ORDER BY round(auc_pr, {_TIE_DECIMALS}) DESC NULLS LAST, model)"
    return evaluation.selectExpr(
        "*", f"auc_pr IS NOT NULL AND {rank_expr} = 1 AS is_best"
    )


@dataclass(frozen=True)
class Evaluation:
    """One row of :func:`evaluate`. The defaults describe a model that had no rows to score."""

    row_count: int = 0
    positives: int = 0
    auc_roc: float | None = None
    auc_pr: float | None = None
    accuracy: float | None = None
    f1: float | None = None


def evaluate_models(scores: Sequence[DataFrame]) -> list[Evaluation]:
    """Evaluate a few models' scores together and collect their metrics to the driver."""
    tagged = (
        df.selectExpr(f"{index} AS model", "label", "probability")
        for index, df in enumerate(scores)
    )
    evaluations = {
        index: Evaluation(*metrics)
        for index, *metrics in evaluate(reduce(DataFrame.union, tagged)).collect()
    }
    return [evaluations.get(index) or Evaluation() for index in range(len(scores))]


def select_best_model(evaluations: Sequence[Evaluation]) -> Evaluation:
    """Return the evaluation with the highest AUC-PR, taking the first on a tie."""
    return max(
        evaluations,
        key=lambda evaluation: round(evaluation.auc_pr or 0.0, _TIE_DECIMALS),
    )


def curve_points(scores: DataFrame, by: Sequence[str] = MODEL_KEYS) -> DataFrame:
    """Return the points of the ROC and precision-recall curves."""
    return cumulative_class_counts(scores, by).selectExpr(
        *by,
        "probability AS threshold",
        "pos_so_far AS true_positives",
        "neg_so_far AS false_positives",
        "try_divide(pos_so_far, pos_total) AS recall_rate",
        "try_divide(neg_so_far, neg_total) AS false_positive_rate",
        "pos_so_far / (pos_so_far + neg_so_far) AS precision_rate",
    )


def compute_confusion_matrix(
    scores: DataFrame, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Return all four confusion matrix cells, with counts also normalized by label and by prediction."""
    cells = [(label, pred) for label in (0, 1) for pred in (0, 1)]
    cell_structs = ", ".join(
        f"named_struct('label', {label}D, 'prediction', {pred}D, 'row_count', n{label}{pred},"
        f" 'share_of_label', try_divide(n{label}{pred}, n{label}0 + n{label}1),"
        f" 'share_of_prediction', try_divide(n{label}{pred}, n0{pred} + n1{pred}))"
        for label, pred in cells
    )
    return (
        scored(scores)
        .groupBy(*by)
        .agg(
            *(
                F.expr(
                    f"count_if(label = {label} AND {prediction()} = {pred}) AS n{label}{pred}"
                )
                for label, pred in cells
            )
        )
        .selectExpr(*by, f"inline(array({cell_structs}))")
    )


def segment_metrics(
    scores: DataFrame, dimensions: Sequence[str], by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute metrics for each value of each dimension."""
    stack_args = ", ".join(
        f"{literal(name)}, CAST({name} AS STRING)" for name in dimensions
    )
    segments = scored(scores).selectExpr(
        *by,
        "label",
        "probability",
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, segment)",
    )
    return _compute_auc_and_confusion(
        segments, [*by, "dimension", "segment"]
    ).selectExpr(
        *by,
        "dimension",
        "segment",
        "row_count",
        "positives",
        "accuracy",
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(tp, positives) AS recall_rate",
        "auc_roc",
    )


def compute_calibration(
    scores: DataFrame, num_bins: int = 10, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compare predicted and observed positive rates in equal-width probability bins."""
    bin_expr = (
        f"CAST(least(floor({num_bins} * probability), {num_bins - 1}) AS INT) AS band"
    )
    return (
        scored(scores)
        .groupBy(*by, F.expr(bin_expr))
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count_if(label = 1) AS positives"),
            F.expr("avg(probability) AS mean_probability"),
            F.expr("count_if(label = 1) / count(*) AS observed_rate"),
            F.expr("avg((probability - label) * (probability - label)) AS brier_score"),
        )
    )


def find_min_cost_thresholds(
    scores: DataFrame, miss_costs: Sequence[int], by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Find the lowest-cost threshold, where a false positive costs 1 and a false negative costs ``miss_cost``.

    Ties go to the threshold that flags the fewest rows. A null threshold means that flagging nothing is optimal.
    """
    cost_template = (
        "named_struct('total_cost', {fp} + miss_cost * ({total} - {tp}), 'flagged', {tp} + {fp}, 'threshold', {at},"
        " 'true_positives', {tp}, 'false_positives', {fp}, 'false_negatives', {total} - {tp})"
    )
    threshold_cost = cost_template.format(
        tp="pos_so_far", fp="neg_so_far", total="pos_total", at="probability"
    )
    all_negative_cost = cost_template.format(
        tp="0L", fp="0L", total="max(pos_total)", at="CAST(NULL AS DOUBLE)"
    )
    return (
        cumulative_class_counts(scores, by)
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, miss_costs))})) AS miss_cost"
        )
        .groupBy(*by, "miss_cost")
        .agg(F.expr(f"least(min({threshold_cost}), {all_negative_cost}) AS best"))
        .selectExpr(
            *by,
            "miss_cost",
            *(
                f"best.{c}"
                for c in (
                    "threshold",
                    "true_positives",
                    "false_positives",
                    "false_negatives",
                    "total_cost",
                )
            ),
        )
    )


def compute_cumulative_gains(
    scores: DataFrame, top_percents: Sequence[int], by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute precision, recall and lift for each top percentage of rows by probability, including ties at the cutoff."""
    cutoff_rank = "(top_pct * (pos_total + neg_total) + 99) div 100"
    return (
        cumulative_class_counts(scores, by)
        .selectExpr(
            "*",
            "pos_so_far + neg_so_far AS flagged",
            f"explode(array({', '.join(map(str, top_percents))})) AS top_pct",
        )
        .filter(f"{cutoff_rank} BETWEEN flagged - pos - neg + 1 AND flagged")
        .selectExpr(
            *by,
            "top_pct",
            "probability AS threshold",
            "flagged",
            "pos_so_far AS arrests",
            "pos_so_far / flagged AS precision_rate",
            "try_divide(pos_so_far, pos_total) AS recall_rate",
            "try_divide(pos_so_far / flagged, pos_total / (pos_total + neg_total)) AS lift",
        )
    )


def evaluate_under_shift(
    scores: DataFrame, positive_shares: dict[str, float], category: str
) -> DataFrame:
    """Compute AUC-PR per model on the observed data, at other positive rates, and with equally weighted categories.

    Existing rows are reweighted rather than resampled or synthesized. All scenarios share one curve, because
    changing the class balance only rescales its two cumulative counts.
    """
    # Wrapping the category in a struct makes the join null-safe.
    rows = scored(scores).selectExpr("*", f"struct(model, {category}) AS stratum")
    stratum_sizes = rows.groupBy("stratum").agg(
        F.expr("count(*) AS weight"), F.expr("1D / count(*) AS share")
    )
    weighted = skew_aware_join(
        rows, stratum_sizes, ["stratum"], "inner", spread_by="id"
    )
    aggregations = {
        **CLASS_COUNTS,
        "mixed_pos": "sum(IF(label = 1, share, 0D))",
        "mixed_neg": "sum(IF(label != 1, share, 0D))",
    }
    scenarios = {
        "observed": ("max(pos_total) / max(pos_total + neg_total)", auc_pr_expr()),
        **{
            name: (
                f"{share!r}D",
                auc_pr_expr(
                    pos_weight=f"({share!r}D * neg_total)",
                    neg_weight=f"({1 - share!r}D * pos_total)",
                ),
            )
            for name, share in positive_shares.items()
        },
        "shifted": (
            "max(mixed_pos_total) / max(mixed_pos_total + mixed_neg_total)",
            auc_pr_expr("mixed_pos", "mixed_neg"),
        ),
    }
    scenario_structs = ", ".join(
        f"named_struct('scenario', {literal(name)}, 'positive_share', {share}, 'auc_pr', {auc_pr})"
        for name, (share, auc_pr) in scenarios.items()
    )
    return (
        cumulative_class_counts(weighted, MODEL_KEYS, aggregations)
        .groupBy("model")
        .agg(
            F.expr(
                f"IF({HAS_BOTH_CLASSES}, array({scenario_structs}), NULL) AS scenarios"
            )
        )
        .selectExpr("model", "inline(scenarios)")
    )


def select_most_uncertain(
    scores: DataFrame, by: Sequence[str], limit: int
) -> DataFrame:
    """Return the ``limit`` ids per group whose probability is closest to the decision threshold.

    Each task keeps only its own closest ids before the shuffle by group.
    """
    distance = f"abs(probability - {DECISION_THRESHOLD}D)"
    return (
        scored(scores)
        .groupBy(*by, "id")
        .agg(
            F.expr(f"min({distance}) AS distance"),
            F.expr(
                f"min_by(probability, struct({distance}, probability)) AS probability"
            ),
        )
        .selectExpr(
            *by,
            f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY distance, id) AS queue_no",
            "id",
            "probability",
            "distance",
        )
        .filter(f"queue_no <= {limit}")
    )
