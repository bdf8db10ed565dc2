"""Feature engineering jobs for analysis and modelling. All fitted transformations use the training split only."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from beatbook.functions.values import fill_null_category
from beatbook.ml import encoding, oversampling, pilot, training
from beatbook.ml.stages import EarthCentredEncoder, time_encoders
from beatbook.operators import categories, preparation, revisions
from beatbook.operators.ordering import with_row_numbers
from beatbook.operators.preparation import CALENDAR_PARTS, LABEL, alias_expressions
from beatbook.schema import CATEGORICAL_COLUMNS
from beatbook.sources import formats, tables
from beatbook.sources.published import PublishedFolder
from beatbook.workspace import (
    run_concurrently,
    materialize,
    output_folder,
    scratch_scope,
)

VECTOR_SCHEMA = (
    StructType().add("id", "long").add("features", VectorUDT()).add("label", "double")
)
SPLIT_NAMES = training.Split._fields


def read_split(spark: SparkSession, data_dir: str) -> training.Split:
    return training.split_incidents(tables.read_incidents(spark, data_dir))


def feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents that have a timestamp and coordinates, with date parts and a numeric arrest flag."""
    return preparation.feature_view(tables.read_incidents(spark, data_dir))


def model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's model input columns, with nulls filled, and its label."""
    return preparation.prepare_model_input(tables.read_incidents(spark, data_dir))


def cyclical_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each incident's hour, weekday and month as sine/cosine pairs."""
    date_parts_df = tables.read_incidents(spark, data_dir).selectExpr(
        "id", *alias_expressions(CALENDAR_PARTS)
    )
    return (
        PipelineModel(time_encoders())
        .transform(date_parts_df)
        .select("id", *encoding.INPUT_GROUPS["cyclical"])
    )


def ecef_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incident's Earth-centred, Earth-fixed (ECEF) coordinates in metres."""
    return (
        EarthCentredEncoder()
        .transform(tables.read_incidents(spark, data_dir))
        .select("id", *encoding.INPUT_GROUPS["geospatial"])
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index offence types, IUCR codes, location descriptions and beats by frequency in the training split."""
    return encoding.build_category_index(read_split(spark, data_dir).train)


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the change feed using the training categories.

    Returns each vector's width and active index. An unseen category encodes as all zeros.
    """
    index_df = category_index(spark, data_dir)
    updates_df = revisions.deduplicate_updates(
        tables.read_updates(spark, data_dir), CATEGORICAL_COLUMNS
    )
    filled_df = updates_df.selectExpr(
        "update_id",
        *alias_expressions({c: fill_null_category(c) for c in CATEGORICAL_COLUMNS}),
    )
    cardinalities = categories.get_cardinalities(index_df, CATEGORICAL_COLUMNS)
    stack_args = ", ".join(
        f"'{column}', {width}, {column}_no" for column, width in cardinalities.items()
    )
    return categories.with_category_indices(
        filled_df, index_df, CATEGORICAL_COLUMNS, "update_id"
    ).selectExpr(
        "update_id",
        f"stack({len(cardinalities)}, {stack_args}) AS (column_name, width, hot_slot)",
    )


def variance_selection(
    spark: SparkSession, data_dir: str, threshold: float = 0.0
) -> DataFrame:
    """List every candidate feature with its variance and, if selected, its index in the output vector."""
    slot_stats_df = encoding.compute_slot_statistics(
        read_split(spark, data_dir).train, threshold
    )
    candidates_df = with_row_numbers(
        slot_stats_df, ["input_no", desc("row_count"), "category"], "raw_slot", first=0
    )
    selected_df = with_row_numbers(
        candidates_df.filter("kept"), ["raw_slot"], "kept_slot", first=0
    )
    return selected_df.unionByName(
        candidates_df.filter("NOT kept"), allowMissingColumns=True
    ).selectExpr(
        "CAST(raw_slot AS INT)",
        "feature_name",
        "slot_variance",
        "kept",
        "CAST(kept_slot AS INT)",
    )


def export_vectors(
    encoder: encoding.IncidentEncoderModel, split: training.Split, root: str
) -> None:
    """Write the id, features and label of the train and test splits as JSON Lines."""

    def export_split(side: str, incidents: DataFrame) -> None:
        vectors_df = encoder.transform(incidents).selectExpr("id", "features", LABEL)
        formats.write_json_lines(vectors_df, f"{root}/vectors/{side}")

    run_concurrently(
        split.train.sparkSession,
        [
            partial(export_split, *named_split)
            for named_split in zip(SPLIT_NAMES, split)
        ],
    )


def read_vectors(spark: SparkSession, root: str, side: str) -> DataFrame:
    return formats.read_json_lines(spark, f"{root}/vectors/{side}", VECTOR_SCHEMA)


def feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the encoder, export both splits as JSON Lines, and read back the non-zero vector entries."""
    root = output_folder(spark, output_dir, "feature_vectors")
    split = read_split(spark, data_dir)
    encoder = encoding.IncidentEncoder().fit(split.train)
    training.save_model(PipelineModel([encoder]), f"{root}/models/encoding")
    export_vectors(encoder, split, root)

    train_df, test_df = (
        read_vectors(spark, root, side).selectExpr("*", f"'{side}' AS split")
        for side in SPLIT_NAMES
    )
    return (
        encoding.unpack_sparse_vector(train_df.union(test_df))
        .selectExpr(
            "id",
            "inline(arrays_zip(slots, slot_values)) AS (slot, slot_value)",
            "split",
            "label",
        )
        .filter("slot_value != 0")
    )


def pilot_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compact set of 17 features for pilot experiments, one column per feature."""
    return pilot.build_feature_table(tables.read_incidents(spark, data_dir))


def smote_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    neighbours: int = oversampling.NUM_NEIGHBOURS,
    seed: int = training.SEED,
) -> DataFrame:
    """Balance the training split by oversampling the minority class with SMOTE, and return the synthetic rows.

    Each synthetic row is interpolated between a training incident and one of its nearest neighbours. The full balanced
    dataset is published under ``balanced``, with original rows unchanged and synthetic rows flagged ``is_synthetic``.
    """
    published = PublishedFolder(
        spark, f"{output_folder(spark, output_dir, 'smote_training_set')}/balanced"
    )
    with scratch_scope():
        inputs_df = encoding.select_feature_inputs(
            read_split(spark, data_dir).train, keep=["id", LABEL]
        )
        train_df = materialize(inputs_df.select("id", "label", *encoding.INPUTS))
        synthetic_df = oversampling.generate_synthetic_rows(
            train_df, encoding.NUMERIC_INPUTS, CATEGORICAL_COLUMNS, neighbours, seed
        )
        flagged_train_df, flagged_synthetic_df = (
            df.withColumn("is_synthetic", lit(df is synthetic_df))
            for df in (train_df, synthetic_df)
        )
        balanced_df = flagged_train_df.unionByName(
            flagged_synthetic_df, allowMissingColumns=True
        )
        folder = published.publish(partial(formats.write_folder, balanced_df))
    return (
        formats.read_folder(spark, folder, balanced_df.schema)
        .filter("is_synthetic")
        .select(*synthetic_df.columns)
    )
