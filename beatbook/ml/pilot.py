"""Compact feature set for initial experiments, using category indices instead of one-hot encoding."""

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from beatbook.functions.values import all_not_null, to_binary_flag
from beatbook.ml import compact, training
from beatbook.ml.encoding import INPUT_GROUPS, NUMBER, as_nominal
from beatbook.ml.stages import time_encoders
from beatbook.operators.categories import (
    get_cardinalities,
    index_categories,
    with_category_indices,
)
from beatbook.operators.preparation import (
    CALENDAR_PARTS,
    filter_complete_rows,
    alias_expressions,
)

_CATEGORICAL_FEATURES = {
    "primary_type": "primary_type",
    "iucr": "iucr",
    "loc_desc": "location_description",
    "beat": "beat",
    "district": "CAST(district AS STRING)",
    "comm_area": "CAST(community_area AS STRING)",
}
_NUMERIC_FEATURES = {
    "x_coordinate": "CAST(x_coordinate AS DOUBLE)",
    "y_coordinate": "CAST(y_coordinate AS DOUBLE)",
    "latitude": "latitude",
    "longitude": "longitude",
    "domestic": to_binary_flag("domestic"),
}
INDEX_COLUMNS = [f"{name}_idx" for name in _CATEGORICAL_FEATURES]
FEATURES = [*INPUT_GROUPS["cyclical"], *INDEX_COLUMNS, *_NUMERIC_FEATURES]


def untuned_classifiers() -> dict[str, Estimator]:
    """Return one classifier per model family with baseline hyperparameters."""
    return {
        training.LOGISTIC_NAME: training.logistic_regression(),
        training.FOREST_NAME: training.random_forest(numTrees=50, maxDepth=5),
        training.BOOSTED_NAME: training.boosted_trees(maxIter=50, maxDepth=5),
    }


def build_feature_table(incidents: DataFrame) -> DataFrame:
    """Return ``id``, features in vector order and ``arrest_flag`` for complete incidents with projected coordinates.

    Categories are indexed over all complete incidents, with nulls last. Indexing does not use the label.
    """
    complete_df = filter_complete_rows(incidents)
    index_df = index_categories(complete_df, _CATEGORICAL_FEATURES)
    inputs_df = complete_df.filter(
        all_not_null(["x_coordinate", "y_coordinate"])
    ).selectExpr(
        "id",
        *alias_expressions(
            {**CALENDAR_PARTS, **_CATEGORICAL_FEATURES, **_NUMERIC_FEATURES}
        ),
        f"{to_binary_flag('arrest', 'INT')} AS arrest_flag",
    )
    index_cols = {
        f"{name}_idx": coalesce(f"{name}_no", lit(cardinality))
        for name, cardinality in get_cardinalities(
            index_df, list(_CATEGORICAL_FEATURES)
        ).items()
    }
    encoded_df = PipelineModel(time_encoders()).transform(
        with_category_indices(inputs_df, index_df, list(_CATEGORICAL_FEATURES), "id")
    )
    return encoded_df.withColumns(index_cols).select("id", *FEATURES, "arrest_flag")


def assemble_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector. Frequency-ordered category indices are treated as numeric at any cardinality."""
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(df)


def training_rows(train: DataFrame, rows: int) -> dict[str, DataFrame]:
    """Return the training DataFrame for each model.

    Large stored tables are read without repartitioning, and vectors are assembled only for logistic regression.
    """
    if compact.is_large(rows, len(FEATURES)):
        vectors_df = assemble_features(train).select("features", as_nominal("label", 2))
        tree_input_df = train.selectExpr(
            "id", "label", *(f"double({name}) AS {NUMBER}{name}" for name in FEATURES)
        )
    else:
        vectors_df = tree_input_df = training.labelled_vectors(
            assemble_features(training.repartition_for_training(train, rows))
        )
    return {
        training.LOGISTIC_NAME: vectors_df,
        training.FOREST_NAME: tree_input_df,
        training.BOOSTED_NAME: tree_input_df,
    }
