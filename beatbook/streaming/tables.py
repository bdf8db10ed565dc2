"""Plain Parquet tables for streaming output, partitioned by micro-batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.functions.values import quoted
from beatbook.sources import files, formats
from beatbook.workspace import create_local_df


class BatchLog:
    """An idempotent Parquet sink. Each batch overwrites its own partition, so restarts never duplicate rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        # Write an empty partition so the schema can be inferred before the first batch.
        if not files.exists(spark, f"{path}/batch=-1/_SUCCESS"):
            self.write(create_local_df(spark, [], self.schema), -1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        formats.write_folder(
            df.select(*self.schema.names), f"{self.path}/batch={batch_id}"
        )

    @property
    def relation(self) -> str:
        """The SQL table reference, including the ``batch`` column. Views on it see new batches as they are written."""
        return f"parquet.{quoted(self.path)}"

    def read(self) -> DataFrame:
        return self.spark.sql(f"SELECT * EXCEPT (batch) FROM {self.relation}")

    def latest(self, keys: Sequence[str]) -> str:
        """Return a SQL query that treats the log as upserts, selecting each key's row from its most recent batch."""
        latest_row_expr = (
            f"max_by(struct({', '.join(self.schema.names)}), batch) AS newest"
        )
        return f"SELECT newest.* FROM (SELECT {latest_row_expr} FROM {self.relation} GROUP BY {', '.join(keys)})"
