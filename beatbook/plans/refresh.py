"""Four-stage full refresh pipeline, from landed CSV pages to the dashboard.

Stages exchange data only through the output folder, so each can run independently in a separate
session. Expensive steps are checkpointed and skipped if they have already completed on the same input.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from beatbook import schema
from beatbook.ml.tuning import GRIDS, SearchGrid
from beatbook.operators import quality
from beatbook.plans import dashboard, features, ingest, insights, models, warehouse
from beatbook.sources import formats
from beatbook.sources.catalog import CatalogDatabase
from beatbook.sources.published import StepCheckpoint
from beatbook.sources.serving import ServingDatabase
from beatbook.workspace import create_local_df, output_folder

ALL_STAGES = (1, 2, 3, 4)


@dataclass(frozen=True)
class RefreshPipeline:
    """The stages of the full refresh. Each reads back its persisted outputs and returns them keyed by artifact name."""

    spark: SparkSession
    data_dir: str
    root: str
    catalog: CatalogDatabase
    serving: ServingDatabase
    grids: Sequence[SearchGrid]
    max_train_rows: int | None

    @property
    def _progress(self) -> StepCheckpoint:
        return StepCheckpoint(self.spark, f"{self.root}/progress")

    def _optimized(self) -> DataFrame:
        self._progress.require("layout")
        return self.catalog.declare_bucketed(warehouse.OPTIMIZED)

    def _predictions(self, grid: SearchGrid) -> DataFrame:
        return self.catalog.read(models.predictions_table(grid))

    def load_extract(self) -> dict[str, DataFrame]:
        report_df = ingest.run_ingest(
            self.spark, self.data_dir, self.root, self.catalog
        )
        if unreconciled := report_df.filter("NOT reconciled").first():
            raise RuntimeError(
                f"The row count of the {unreconciled.stage} step does not reconcile"
            )
        return {
            "staging": ingest.StagingTables(self.spark, self.root).accepted(),
            "warehouse": self.catalog.read(warehouse.INCIDENTS),
        }

    def lay_out_and_summarise(self) -> dict[str, DataFrame]:
        self._progress.require("export")
        export_path = warehouse.incidents_folder(self.root)
        incidents = formats.read_folder(self.spark, export_path, schema.INCIDENTS)
        self._progress.once(
            "layout",
            export_path,
            lambda: warehouse.build_optimized(self.catalog, incidents),
        )
        optimized_df = self._optimized()
        warehouse.point_views_at(self.catalog, warehouse.OPTIMIZED)
        insight_dfs = insights.publish_insights(optimized_df, self.root, self.serving)
        return {
            "optimized": optimized_df,
            **{insight.name: df for insight, df in insight_dfs.items()},
        }

    def train_models(self) -> dict[str, DataFrame]:
        optimized_df = self._optimized()
        self._progress.once(
            "training",
            self.catalog.folder(warehouse.OPTIMIZED),
            lambda: models.train_and_publish(
                optimized_df, self.root, self.grids, self.max_train_rows
            ),
            settings=[*self.grids, self.max_train_rows],
        )
        models.register_result_tables(self.catalog, self.root, self.grids)
        return {
            **{
                split: features.read_vectors(self.spark, self.root, split)
                for split in features.SPLIT_NAMES
            },
            **{
                f"predictions_{grid.short_name}": self._predictions(grid)
                for grid in self.grids
            },
            "evaluation": self.catalog.read(models.EVALUATION_TABLE),
        }

    def publish_dashboard(self) -> dict[str, DataFrame]:
        self._progress.require("training")
        models.register_result_tables(self.catalog, self.root, self.grids)
        predictions = {
            models.predictions_table(grid): (
                self._predictions(grid),
                f"Test predictions of the {grid.name}",
            )
            for grid in self.grids
        }
        evaluation_df = self.catalog.read(models.EVALUATION_TABLE)
        dashboard.publish_dashboard(
            self._optimized(),
            evaluation_df,
            predictions,
            self.catalog,
            self.serving,
            self.grids,
        )
        return {
            table: self.serving.read(table)
            for table in ("schema_info", "ml_features", "ml_gridsearch")
        }


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    serving: ServingDatabase | None = None,
    stages: Sequence[int] = ALL_STAGES,
    grids: Sequence[SearchGrid] = GRIDS,
    max_train_rows: int | None = None,
) -> DataFrame:
    """Run ingest (1), layout and summaries (2), training (3) and the dashboard load (4); return artifact row counts.

    The run stops at the first failure. Rerun with the same ``output_dir`` to resume from that point.
    """
    if not set(stages) <= set(ALL_STAGES):
        raise ValueError(f"Stages are numbered {ALL_STAGES}")
    root = output_folder(spark, output_dir, "full_refresh_run")
    catalog = CatalogDatabase(spark, root, database)
    pipeline = RefreshPipeline(
        spark, data_dir, root, catalog, serving or catalog, grids, max_train_rows
    )
    stage_fns = (
        pipeline.load_extract,
        pipeline.lay_out_and_summarise,
        pipeline.train_models,
        pipeline.publish_dashboard,
    )
    rows = []
    for stage in sorted(set(stages)):
        table_stats = quality.measure_tables(stage_fns[stage - 1]())
        rows += [
            (artifact, stage, stats.row_count)
            for artifact, stats in table_stats.items()
        ]
    return create_local_df(spark, rows, "artifact STRING, stage INT, row_count BIGINT")
