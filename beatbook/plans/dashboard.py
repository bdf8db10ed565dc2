"""Dashboard tables describing the data and models. All values are measured or derived."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.ml import tuning
from beatbook.ml.encoding import INPUT_GROUPS
from beatbook.ml.tuning import GRIDS, SearchGrid
from beatbook.operators import metrics, quality
from beatbook.plans.models import GRID_MANIFEST_SCHEMA
from beatbook.sources import tables
from beatbook.sources.catalog import CatalogDatabase
from beatbook.sources.serving import ServingDatabase
from beatbook.workspace import (
    run_concurrently,
    create_local_df,
    materialize,
    output_folder,
)

DESCRIPTIONS = {
    "ml_evaluation": "Test metrics of each model",
    "schema_info": "Columns of the incident table, with their types",
    "ml_features": "Model inputs, by group",
    "ml_gridsearch": "Values tried for each tuned parameter",
}
DELIMITED_COPIES = ("ml_features", "ml_gridsearch")


def _publish_and_verify(
    serving: ServingDatabase, table: str, content: DataFrame
) -> DataFrame:
    """Overwrite a small table and raise if the rows read back differ from those written."""
    published = serving.replace(table, content)
    if sorted(published.collect(), key=repr) != sorted(content.collect(), key=repr):
        raise RuntimeError(f"{table} does not read back as it was written")
    return published


def publish_dashboard(
    incidents: DataFrame,
    evaluation: DataFrame,
    other_tables: dict[str, tuple[DataFrame, str]],
    catalog: CatalogDatabase,
    serving: ServingDatabase,
    grids: Sequence[SearchGrid] = GRIDS,
) -> DataFrame:
    """Overwrite the dashboard tables and return ``dataset_info``, which lists them and ``other_tables``.

    ``other_tables`` maps a table name to its DataFrame and description.
    """
    spark = incidents.sparkSession
    feature_groups = [
        (group, len(features), ", ".join(features))
        for group, features in INPUT_GROUPS.items()
    ]
    dashboard_tables = {
        "ml_evaluation": evaluation.select(
            "model", "auc_roc", "auc_pr", "accuracy", "f1"
        ),
        "schema_info": create_local_df(
            spark, incidents.dtypes, "column_name STRING, data_type STRING"
        ),
        "ml_features": create_local_df(
            spark,
            feature_groups,
            "feature_group STRING, feature_count INT, description STRING",
        ),
        "ml_gridsearch": create_local_df(
            spark, tuning.build_grid_manifest(grids), GRID_MANIFEST_SCHEMA
        ),
    }
    published = run_concurrently(
        spark,
        [
            *(
                partial(_publish_and_verify, serving, table, content)
                for table, content in dashboard_tables.items()
            ),
            *(
                partial(
                    catalog.replace_delimited, f"{table}_text", dashboard_tables[table]
                )
                for table in DELIMITED_COPIES
            ),
        ],
    )
    datasets = {"incidents": (incidents, "One row per incident"), **other_tables}
    datasets.update(
        {
            table: (df, DESCRIPTIONS[table])
            for table, df in zip(dashboard_tables, published)
        }
    )
    sizes = quality.measure_tables({table: df for table, (df, _) in datasets.items()})
    info_rows = [
        (table, sizes[table].row_count, sizes[table].column_count, description)
        for table, (_, description) in datasets.items()
    ]
    info_schema = (
        "table_name STRING, record_count BIGINT, column_count INT, description STRING"
    )
    return _publish_and_verify(
        serving, "dataset_info", create_local_df(spark, info_rows, info_schema)
    )


def dashboard_tables_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    serving: ServingDatabase | None = None,
) -> DataFrame:
    """Publish the dashboard tables for model metrics, schema, features, tuning grids and table sizes."""
    catalog = CatalogDatabase(
        spark, output_folder(spark, output_dir, "dashboard_tables_publish"), database
    )
    scores = tables.holdout_scores(spark, data_dir)
    return publish_dashboard(
        tables.read_incidents(spark, data_dir),
        materialize(metrics.evaluate(scores)),
        {"holdout_scores": (scores, "Scores of held-out incidents, by model")},
        catalog,
        serving or catalog,
    )
