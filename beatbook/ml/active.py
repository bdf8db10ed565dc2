"""Active learning: select which incidents with new offence codes to label in each round.

The learner is a logistic regression with a Gaussian prior on its weights. Selection uses query by committee, with the
Laplace approximation of the posterior as the committee. Its disagreement about a code is 1 / information, where each
labelled row of that code adds p (1 - p) to the information, so no committee member has to be fitted.

A row's priority grows with its uncertainty, the disagreement its label would remove, and the total uncertainty of the
rows sharing its code. Repeated selections from one code have diminishing returns, which keeps a batch diverse.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit

from beatbook.functions.hashing import uniform_hash
from beatbook.ml import training
from beatbook.operators.joins import skew_aware_join
from beatbook.operators.ordering import with_row_numbers
from beatbook.workspace import materialize

# Prior variance of a code's effect on the log odds.
PRIOR_VARIANCE = 1.0
ITERATIONS = 25

Strategy = Callable[[DataFrame], DataFrame]


def by_disagreement(pool: DataFrame) -> DataFrame:
    """Return the unlabelled rows of a scored pool with a query-by-committee ``priority``."""
    uncertainty_df = pool.selectExpr(
        "id",
        "code",
        "probability",
        "picked_round",
        "probability * (1 - probability) AS doubt",
    )
    # A window partitioned by code would rank all rows of a frequent code in a single task.
    unlabelled_df = with_row_numbers(
        uncertainty_df.filter("picked_round IS NULL"),
        ["code", desc("doubt"), "id"],
        "place",
    )
    code_stats_df = (
        unlabelled_df.unionByName(
            uncertainty_df.filter("picked_round IS NOT NULL"), allowMissingColumns=True
        )
        .groupBy("code")
        .agg(
            expr("min(place) AS first_place"),
            expr("sum(doubt) AS at_stake"),
            expr(
                f"{1 / PRIOR_VARIANCE}D + sum(IF(picked_round IS NULL, 0, doubt)) AS information"
            ),
            expr("count(place) AS weight"),
        )
    )
    information = "(information + (place - first_place) * doubt)"
    # Round to single precision so the priority does not depend on the summation order across tasks.
    priority = f"double(float(doubt * at_stake * (1 / {information} - 1 / ({information} + doubt)))) AS priority"
    return skew_aware_join(
        unlabelled_df, code_stats_df, ["code"], "inner", "id"
    ).selectExpr("id", "code", "probability", priority)


def at_random(pool: DataFrame, seed: int = training.SEED) -> DataFrame:
    """Return the unlabelled rows of a pool with a uniformly distributed ``priority``."""
    priority = f"double({uniform_hash('id', seed, 'labelling')}) AS priority"
    return pool.filter("picked_round IS NULL").selectExpr(
        "id", "code", "probability", priority
    )


def build_labelling_queue(
    pool: DataFrame, strategy: Strategy, batch_size: int
) -> DataFrame:
    """Return the next ``batch_size`` rows to label, ranked in ``queue_no``. The batch may be arbitrarily large.

    ``pool`` has ``id``, ``code``, the current model's ``probability``, and the ``picked_round`` of labelled rows.
    """
    return with_row_numbers(
        strategy(pool), [desc("priority"), "id"], "queue_no"
    ).filter(f"queue_no <= {batch_size}L")


@dataclass(frozen=True)
class Learner:
    """Learner whose initial training set, ``known``, has ``features`` and ``label``. ``rows`` is its row count."""

    known: DataFrame
    rows: int

    def score(
        self, df: DataFrame, queried_df: DataFrame | None = None, num_queried: int = 0
    ) -> DataFrame:
        """Fit on the initial and queried rows, then return ``df`` with ``probability`` in place of ``features``."""
        if not (num_rows := self.rows + num_queried):
            return df.drop("features").withColumn("probability", lit(0.5))
        train_df = self.known.select("features", "label")
        if num_queried:
            train_df = train_df.union(
                training.repartition_for_training(queried_df, num_queried).select(
                    "features", "label"
                )
            )
        prior_params = {
            "regParam": 1 / (PRIOR_VARIANCE * num_rows),
            "standardization": False,
        }
        classifier = training.logistic_regression(
            family="binomial", maxIter=ITERATIONS, **prior_params
        )
        scored_df = training.with_probability(
            training.fit_classifier(classifier, train_df).transform(df)
        )
        return materialize(
            scored_df.select(*df.drop("features").columns, "probability")
        )


@dataclass(frozen=True)
class LabellingRound:
    """One round's labelling ``queue``, and all ``scores`` after refitting, with each row's ``picked_round``."""

    number: int
    labelled: int
    queue: DataFrame
    scores: DataFrame


def simulate_active_learning(
    learner: Learner,
    incidents_df: DataFrame,
    initial_scores_df: DataFrame,
    labels_df: DataFrame,
    strategy: Strategy,
    batch_sizes: list[int],
) -> Iterator[LabellingRound]:
    """Select rows, look up their labels and refit, once per batch. ``batch_sizes`` must sum to at most the pool size.

    ``incidents_df`` has ``id``, ``code``, ``features`` and ``in_pool``, and ``initial_scores_df`` has its scores before
    the first round. Neither has labels: those are joined from ``labels_df``, for the selected ids only.
    """
    scores_df = initial_scores_df.withColumn("picked_round", lit(None).cast("int"))
    num_labelled = 0
    for round_no, batch_size in enumerate(batch_sizes, start=1):
        queue_df = build_labelling_queue(
            scores_df.filter("in_pool"), strategy, batch_size
        )
        num_labelled = num_labelled + batch_size
        prev_selected_df = scores_df.filter("picked_round IS NOT NULL").select(
            "id", "picked_round"
        )
        selected_df = materialize(
            prev_selected_df.union(queue_df.select("id", lit(round_no)))
        )
        with_round_df = incidents_df.join(selected_df, "id", "left")
        scores_df = learner.score(
            with_round_df,
            incidents_df.join(selected_df, "id").join(labels_df, "id"),
            num_labelled,
        )
        yield LabellingRound(round_no, num_labelled, queue_df, scores_df)
