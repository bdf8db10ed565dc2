"""Training, persistence and scoring for arrest models.

Each model is a ``PipelineModel`` whose first stage is its fitted encoder, so it accepts raw incidents.
"""

import copy
import math
import threading
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.feature import MinMaxScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from beatbook.ml import bagging, boosting, compact, network, oversampling
from beatbook.ml.compact import Shape
from beatbook.ml.encoding import (
    INPUTS,
    NUMERIC_INPUTS,
    IncidentEncoder,
    IncidentEncoderModel,
    as_nominal,
    select_feature_inputs,
)
from beatbook.operators import metrics, sampling
from beatbook.operators.preparation import IS_COMPLETE, LABEL, filter_complete_rows
from beatbook.schema import CATEGORICAL_COLUMNS
from beatbook.workspace import checkpoint, materialize, store

SEED = 42
MAX_BINS = 500
LOGISTIC_NAME = "Logistic Regression"
FOREST_NAME = "Random Forest"
BOOSTED_NAME = "Gradient Boosted Trees"

# Tree training runs one Spark job per level, so partitions must be large enough to amortise the task overhead.
MIN_ROWS_PER_PARTITION = 12_000
MAX_ROWS_PER_PARTITION = 100_000
SMALL_DATA_PARTITIONS = 8

_TREE_LEARNERS = [boosting, bagging]
_COMPACT_LEARNERS = [*_TREE_LEARNERS, network]


def logistic_regression(**settings) -> LogisticRegression:
    return LogisticRegression(**{"maxIter": 10, **settings})


def random_forest(**settings) -> RandomForestClassifier:
    """Create a random forest classifier with tuned defaults, which ``settings`` can override."""
    return RandomForestClassifier(
        **{
            "numTrees": 50,
            "maxDepth": 10,
            "maxBins": MAX_BINS,
            "seed": SEED,
            **settings,
        }
    )


def boosted_trees(**settings) -> GBTClassifier:
    """Create a gradient-boosted tree classifier with tuned defaults, which ``settings`` can override."""
    return GBTClassifier(
        **{
            "maxIter": 20,
            "maxDepth": 6,
            "stepSize": 0.1,
            "maxBins": MAX_BINS,
            "seed": SEED,
            **settings,
        }
    )


def perceptron(
    slots: int, hidden: Sequence[int] = (16,), iterations: int = 40
) -> Pipeline:
    """Create a multilayer perceptron pipeline with min-max scaling to [0, 1], which leaves one-hot slots unchanged."""
    mlp = MultilayerPerceptronClassifier(
        featuresCol="scaled", layers=[slots, *hidden, 2], maxIter=iterations, seed=SEED
    )
    return Pipeline(stages=[MinMaxScaler(inputCol="features", outputCol="scaled"), mlp])


class Split(NamedTuple):
    train: DataFrame
    test: DataFrame


def split_incidents(incidents: DataFrame) -> Split:
    """Split the incidents that have a timestamp and coordinates into training and test sets."""
    return Split(*sampling.train_test_split(filter_complete_rows(incidents)))


def repartition_for_training(
    df: DataFrame, rows: int, small_data_partitions: int = SMALL_DATA_PARTITIONS
) -> DataFrame:
    """Hash-partition and sort by id, deriving the partition count from ``rows`` alone.

    MLlib samples per partition, so this makes the model independent of file layout and cluster size.
    """
    min_partitions = min(
        math.ceil(rows / MIN_ROWS_PER_PARTITION), small_data_partitions
    )
    return df.repartition(
        max(min_partitions, math.ceil(rows / MAX_ROWS_PER_PARTITION), 1), "id"
    ).sortWithinPartitions("id")


def labelled_vectors(encoded: DataFrame) -> DataFrame:
    """Checkpoint ``id``, ``features``, ``label`` and ``fold``, so fits do not re-encode lost partitions."""
    fold_col = expr(f"{sampling.fold_expr()} AS fold")
    return checkpoint(
        encoded.select("id", "features", as_nominal("label", 2), fold_col)
    )


def fit_classifier(
    classifier: Estimator, vectors: DataFrame, shape: Shape | None = None
) -> Transformer:
    """Fit a classifier, using compact blocks if ``shape`` is large, and drop the training summary.

    The summary would pull the session into every scoring task's closure, and a session that has run an
    ``Observation`` cannot be serialised.
    """
    if shape and compact.is_large(shape.rows, shape.slots):
        for learner in _COMPACT_LEARNERS:
            if learner.accepts(classifier):
                return learner.fit(classifier, vectors, shape)
    model = classifier.fit(vectors)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(vectors.sparkSession._jvm.scala.Option.empty())
    return model


def group_joint_fits(
    classifiers: Sequence[Estimator],
) -> list[tuple[Callable, list[int]]]:
    """Group tree classifiers that can share training passes. Return each group's fit function and indices."""
    groups: dict[tuple, list[int]] = {}
    for index, classifier in enumerate(classifiers):
        [learner] = [
            candidate for candidate in _TREE_LEARNERS if candidate.accepts(classifier)
        ]
        groups.setdefault((learner, learner.shared_settings(classifier)), []).append(
            index
        )
    return [(learner.fit_together, indices) for (learner, _), indices in groups.items()]


class TrainingSet:
    """Training incidents, encoded once and reused across fits.

    ``max_train_rows`` caps the labelled training rows with a deterministic sample; by default all rows are used.
    It does not affect which rows are scored.
    """

    def __init__(
        self,
        train: DataFrame,
        max_train_rows: int | None = None,
        inputs: Sequence[str] = INPUTS,
    ):
        if max_train_rows is not None:
            train = sampling.exact_sample(train, str(max_train_rows))
        self.spark = train.sparkSession
        self._train = train
        # Selecting the training rows and deriving their features costs several times as much as reading them back.
        required_cols = dict.fromkeys(["id", "label", *CATEGORICAL_COLUMNS, *inputs])
        self._inputs = store(
            select_feature_inputs(train, keep=["id", LABEL]).select(*required_cols),
            positives="count_if(label = 1)",
        )
        self._use(
            IncidentEncoder(inputs=list(inputs), prepared=True).fit(self._inputs.rows)
        )

    def _use(
        self, encoder: IncidentEncoderModel, wider: "TrainingSet | None" = None
    ) -> None:
        self.encoder, self._wider = encoder, wider
        self.rows = self.encoder.training_rows
        cardinalities = tuple(
            map(len, self.encoder.getOrDefault("categories").values())
        )
        self.shape = Shape(
            self.rows, cardinalities, len(self.encoder.getOrDefault("numerics"))
        )
        self._stored: dict[str, DataFrame] = {}
        self._storing = threading.Lock()

    def narrowed(self, inputs: Sequence[str]) -> "TrainingSet":
        """Return the same rows with a subset of the features, without refitting the encoder or re-encoding."""
        subset = copy.copy(self)
        subset._use(self.encoder.narrowed(inputs), wider=self)
        return subset

    def _once(self, cache_key: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        with self._storing:
            if cache_key not in self._stored:
                self._stored[cache_key] = build_df()
            return self._stored[cache_key]

    @property
    def vectors(self) -> DataFrame:
        """The rows as :func:`labelled_vectors`, checkpointed on first access."""
        repartitioned = repartition_for_training(self._train, self.rows).selectExpr(
            "*", LABEL
        )
        return self._once(
            "vectors", lambda: labelled_vectors(self.encoder.transform(repartitioned))
        )

    def _code(self, *extra_exprs: str) -> DataFrame:
        return self.encoder.code_inputs(
            self._inputs.rows, keep=["id", "label", *extra_exprs]
        )

    @property
    def coded(self) -> DataFrame:
        """``id``, ``label`` and one encoded column per feature. Feature subsets share one materialised copy."""
        if self._wider:
            parent_df = self._wider.coded
            shared_df = self._wider._once("shared", lambda: materialize(parent_df))
            return shared_df.select("id", "label", *self.encoder.coded_columns())
        return self._once("coded", self._code)

    @property
    def coded_with_folds(self) -> DataFrame:
        """:attr:`coded` plus ``fold``, materialised as the fold hash costs more than a read. Later fits reuse it."""
        df = self._once(
            "folds", lambda: materialize(self._code(f"{sampling.fold_expr()} AS fold"))
        )
        self._once("coded", lambda: df)
        return df

    def fold_vectors(self, fold: int) -> DataFrame:
        """Return the ``features`` and ``label`` of one fold, encoded on read."""
        fold_df = self._inputs.rows.filter(f"{sampling.fold_expr()} = {fold}")
        return self.encoder.encode_inputs(fold_df, keep=["label"]).select(
            "features", "label"
        )

    def takes_codes(self, classifier: Estimator) -> bool:
        """Return whether the fit needs neither feature vectors nor sorted rows: true for trees on a large dataset."""
        return compact.is_large(self.rows, self.shape.slots) and any(
            learner.accepts(classifier) for learner in _TREE_LEARNERS
        )

    def _rows_for(self, classifier: Estimator) -> DataFrame:
        return self.coded if self.takes_codes(classifier) else self.vectors

    def fit(self, classifier: Estimator) -> PipelineModel:
        return PipelineModel(
            [
                self.encoder,
                fit_classifier(classifier, self._rows_for(classifier), self.shape),
            ]
        )

    def fit_balanced(self, classifier: Estimator) -> PipelineModel:
        """Fit with balanced class weights, giving each class half of the total weight."""
        weighted_classifier = classifier.copy({classifier.weightCol: "weight"})
        train_df = self._rows_for(weighted_classifier)
        num_positives = self._inputs.measures["positives"]
        weight_expr = f"{self.rows}D / (2 * IF(label = 1, {num_positives}L, {self.rows - num_positives}L)) AS weight"
        return PipelineModel(
            [
                self.encoder,
                fit_classifier(
                    weighted_classifier,
                    train_df.selectExpr("*", weight_expr),
                    self.shape,
                ),
            ]
        )

    def fit_oversampled(self, classifier: Estimator) -> PipelineModel:
        """Fit after adding enough synthetic minority-class rows to balance the classes."""
        inputs = materialize(select_feature_inputs(self._train, keep=["id", LABEL]))
        synthetic_df = oversampling.generate_synthetic_rows(
            inputs, NUMERIC_INPUTS, CATEGORICAL_COLUMNS, seed=SEED
        )
        stored = store(synthetic_df.withColumnRenamed("synthetic_no", "id"))
        if self.takes_codes(classifier):
            train_df = self.encoder.code_inputs(inputs, keep=["id", "label"])
            train_df = train_df.union(
                self.encoder.code_inputs(stored.rows, keep=["id", "label"])
            )
        else:
            repartitioned = repartition_for_training(
                stored.rows, stored.measures["count"]
            )
            train_df = self.vectors.union(
                labelled_vectors(
                    self.encoder.encode_inputs(repartitioned, keep=["id", "label"])
                )
            )
        shape = replace(self.shape, rows=self.rows + stored.measures["count"])
        return PipelineModel(
            [self.encoder, fit_classifier(classifier, train_df, shape)]
        )


def with_probability(predictions: DataFrame) -> DataFrame:
    """Replace the ``probability`` vector with the arrest probability, and derive ``prediction`` from it."""
    scored = predictions.withColumn("probability", vector_to_array("probability")[1])
    return scored.withColumn("prediction", expr(metrics.prediction()))


def score(model: PipelineModel, incidents: DataFrame) -> DataFrame:
    """Add ``probability`` and ``prediction`` to raw incidents; null if the timestamp or coordinates are missing."""
    return with_probability(model.transform(incidents)).selectExpr(
        *incidents.columns,
        *(
            f"IF({IS_COMPLETE}, {column}, NULL) AS {column}"
            for column in ("probability", "prediction")
        ),
    )


def score_with_labels(
    model: PipelineModel, incidents: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    return score(model, incidents).selectExpr(
        "id", *keep, LABEL, "probability", "prediction"
    )


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)
