import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    VarianceThresholdSelector,
    VectorAssembler,
)

from beatbook.ml import encoding, pilot, training
from beatbook.ml.stages import CyclicalEncoder, EarthCentredEncoder
from beatbook.operators import joins
from beatbook.plans import features, features_sql
from beatbook.schema import CATEGORICAL_COLUMNS
from beatbook.sources import tables
from beatbook.workspace import create_local_df
from tests.builders import make_incident
from tests.comparing import assert_matches_sql


def vectors(df):
    return {
        row.id: row.features.toArray().tolist()
        for row in df.select("id", "features").collect()
    }


def test_stage_params_persist_across_save_and_load(spark, out):
    stages = [
        CyclicalEncoder(inputCol="minute", outputCol="clock", period=60),
        EarthCentredEncoder(latitudeCol="north", longitudeCol="east", outputCol="at"),
    ]
    training.save_model(PipelineModel(stages), out)
    rows = [(15, 41.85, -87.65), (60, 90.0, 0.0), (None, 0.0, None)]
    df = create_local_df(spark, rows, "minute INT, north DOUBLE, east DOUBLE")
    quarter_period, full_period, with_nulls = (
        row[3:] for row in training.load_model(out).transform(df).collect()
    )
    assert quarter_period == pytest.approx(
        (1, 0, 195101.160, -4754129.361, 4233207.889), abs=1e-3
    )
    assert (
        full_period == pytest.approx((0, 1, 0, 0, 6356752.314), abs=1e-3)
        and math.copysign(1, full_period[0]) == 1
    )
    assert with_nulls == (None, None, None, None, 0.0)


def test_encoder_matches_equivalent_mllib_pipeline(spark, small_dir):
    train_df, test_df = training.split_incidents(
        tables.read_incidents(spark, small_dir).filter("location_description != ''")
    )
    index_cols, one_hot_cols = (
        [f"{column}_{suffix}" for column in CATEGORICAL_COLUMNS]
        for suffix in ("no", "hot")
    )
    mllib_model = Pipeline(
        stages=[
            StringIndexer(
                inputCols=CATEGORICAL_COLUMNS,
                outputCols=index_cols,
                handleInvalid="keep",
            ),
            OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
            VectorAssembler(
                inputCols=one_hot_cols + encoding.NUMERIC_INPUTS, outputCol="raw"
            ),
            VarianceThresholdSelector(
                featuresCol="raw", outputCol="features", varianceThreshold=0.01
            ),
        ]
    ).fit(encoding.select_feature_inputs(train_df))
    encoder = encoding.IncidentEncoder(varianceThreshold=0.01).fit(train_df)
    assert vectors(encoder.transform(test_df)) == vectors(
        mllib_model.transform(encoding.select_feature_inputs(test_df, keep=["id"]))
    )


def test_constant_features_are_dropped_and_unseen_categories_encode_as_zeros(
    spark, data
):
    beats = ["b", "b", "", None, "unseen"]
    incidents_df = tables.read_incidents(
        spark,
        data(incidents=[make_incident(id, beat=beat) for id, beat in enumerate(beats)]),
    )
    encoder = encoding.IncidentEncoder().fit(incidents_df.filter("id < 4"))
    assert [name for _, name in encoder.slots()] == ["beat=b", "beat=", "beat=Unknown"]
    assert vectors(encoder.transform(incidents_df.filter("id > 1"))) == {
        2: [0, 1, 0],
        3: [0, 0, 1],
        4: [0, 0, 0],
    }
    with pytest.raises(ValueError, match="nothing to learn"):
        encoding.IncidentEncoder().fit(incidents_df.filter("id < 2"))


def test_encoder_rejects_too_many_categories(spark, odd_dir):
    with pytest.raises(ValueError, match="More than 20 categories"):
        encoding.IncidentEncoder(maxSlots=20).fit(
            features.read_split(spark, odd_dir).train
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (features.one_hot_encoding, features_sql.ONE_HOT_SLOTS),
        (features.pilot_feature_vectors, features_sql.PILOT_FEATURES),
    ],
    ids=["one_hot", "pilot"],
)
def test_index_above_broadcast_threshold_falls_back_to_join(
    spark, odd_dir, monkeypatch, job, statement
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_saved_encoder_reproduces_exported_vectors(spark, odd_dir, out):
    features.feature_vectors(spark, odd_dir, out)
    loaded_model = training.load_model(f"{out}/models/encoding")
    for split_name, split_df in zip(
        features.SPLIT_NAMES,
        training.split_incidents(tables.read_incidents(spark, odd_dir)),
    ):
        assert vectors(features.read_vectors(spark, out, split_name)) == vectors(
            loaded_model.transform(split_df)
        )


@pytest.mark.parametrize("codes", [40, 499, 501])
def test_pilot_trees_treat_categories_as_numeric_at_any_cardinality(spark, data, codes):
    rows = [
        make_incident(
            id, iucr=str(id), beat=str(id % 3), district=None, arrest=id % 2 == 0
        )
        for id in range(codes)
    ]
    features_df = pilot.build_feature_table(
        tables.read_incidents(spark, data(incidents=rows))
    )
    assembled_df = pilot.assemble_features(
        features_df.selectExpr("*", "CAST(arrest_flag AS DOUBLE) AS label")
    )
    assert assembled_df.schema["features"].metadata["ml_attr"]["attrs"].keys() == {
        "numeric"
    }
    assert (
        training.random_forest(numTrees=2, maxDepth=2).fit(assembled_df).numFeatures
        == 17
    )
