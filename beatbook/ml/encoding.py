"""Encode incidents as feature vectors.

A vector holds one binary slot per category of each categorical input, followed by the numeric inputs. Slots with
zero variance in the training data are dropped.
"""

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, unwrap_udt

from beatbook.functions.values import fill_null_category, literal
from beatbook.ml.stages import EarthCentredEncoder, time_encoders
from beatbook.operators.categories import count_categories, index_categories
from beatbook.operators.preparation import MODEL_INPUTS, alias_expressions
from beatbook.schema import CATEGORICAL_COLUMNS
from beatbook.workspace import store

INPUT_GROUPS = {
    "categorical": CATEGORICAL_COLUMNS,
    "numerical": [
        "district",
        "community_area",
        "x_coordinate",
        "y_coordinate",
        "domestic",
    ],
    "cyclical": [
        "hour_sin",
        "hour_cos",
        "day_sin",
        "day_cos",
        "month_sin",
        "month_cos",
    ],
    "geospatial": ["ecef_x", "ecef_y", "ecef_z"],
}
INPUTS = [name for group in INPUT_GROUPS.values() for name in group]
NUMERIC_INPUTS = [name for name in INPUTS if name not in CATEGORICAL_COLUMNS]
_CATEGORY_EXPRS = {column: fill_null_category(column) for column in CATEGORICAL_COLUMNS}
# Column name prefixes for category indices and numeric values in index-encoded rows.
PLACE, NUMBER = "place_", "number_"

# The fitted encoding is serialised to every task as part of the model, so its size must be bounded.
MAX_SLOTS = 1_000_000
# Session config key that overrides this limit for encoders that do not set ``maxSlots`` explicitly.
MAX_SLOTS_SETTING = "spark.beatbook.maxSlots"
_NO_VARIANCE_MESSAGE = (
    "No input varies over the training rows, so there is nothing to learn from"
)


def select_feature_inputs(incidents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the ``keep`` expressions and derive the input columns for feature encoding."""
    prepared_df = incidents.selectExpr(*keep, *alias_expressions(MODEL_INPUTS))
    return PipelineModel([*time_encoders(), EarthCentredEncoder()]).transform(
        prepared_df
    )


def build_category_index(train_df: DataFrame) -> DataFrame:
    """Index the categories of each categorical input by their frequency in ``train_df``."""
    return index_categories(train_df, _CATEGORY_EXPRS)


def compute_slot_statistics(
    train_df: DataFrame,
    threshold: float = 0.0,
    inputs: Sequence[str] = INPUTS,
    prepared: bool = False,
) -> DataFrame:
    """Return each candidate slot's sample variance over ``train_df`` and whether it exceeds ``threshold``.

    Slot order is defined by ``input_no``, descending ``row_count`` and ``category``. Category variances are derived
    from counts, without building vectors. Set ``prepared`` if :func:`select_feature_inputs` was already applied.
    """
    category_counts = store(
        count_categories(train_df, _CATEGORY_EXPRS),
        values="coalesce(sum(row_count), 0)",
    )
    num_rows_sql = f"{category_counts.measures['values'] // len(_CATEGORY_EXPRS)}L"
    categorical_stats_df = category_counts.rows.filter(
        col("column_name").isin(*inputs)
    ).selectExpr(
        "column_name AS input",
        "category",
        "row_count",
        f"IF(row_count = {num_rows_sql}, 0D, row_count / {num_rows_sql} * ({num_rows_sql} - row_count) / ({num_rows_sql} - 1)) AS slot_variance",
    )
    variance_structs_sql = ", ".join(
        f"named_struct('input', '{name}', 'variance', IF(min({name}) = max({name}), 0D, var_samp({name})))"
        for name in inputs
        if name not in CATEGORICAL_COLUMNS
    )
    numeric_stats_df = (
        (train_df if prepared else select_feature_inputs(train_df))
        .selectExpr(f"array({variance_structs_sql}) AS slots")
        .selectExpr("inline(slots)")
        .selectExpr("input", "CAST(NULL AS STRING)", num_rows_sql, "variance")
    )
    return categorical_stats_df.union(numeric_stats_df).selectExpr(
        "*",
        f"{num_rows_sql} AS rows",
        f"array_position(array({', '.join(map(literal, inputs))}), input) AS input_no",
        "concat_ws('=', input, category) AS feature_name",
        f"coalesce(slot_variance > {float(threshold)!r}D, false) AS kept",
    )


def as_nominal(column: str, cardinality: int) -> Column:
    """Mark an index column as nominal for MLlib, recording only its cardinality to keep labels out of query plans."""
    return col(column).alias(
        column, metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}}
    )


class CategoryIndexer:
    """Indexes string columns against fixed category lists. Null and unseen values get the index after the last."""

    def __init__(self, categories: dict[str, list[str]]):
        self.categories = categories
        self._indexers = PipelineModel(
            [
                StringIndexerModel.from_labels(
                    labels,
                    inputCol=column,
                    outputCol=f"{column}_idx",
                    handleInvalid="keep",
                )
                for column, labels in categories.items()
            ]
        )

    def numbers(self, df: DataFrame) -> DataFrame:
        """Add a ``<column>_idx`` category index for each column."""
        index_cols = [
            as_nominal(f"{column}_idx", len(labels) + 1)
            for column, labels in self.categories.items()
        ]
        return self._indexers.transform(df).select(*df.columns, *index_cols)

    def one_hot(self, df: DataFrame) -> DataFrame:
        """Add a ``<column>_hot`` one-hot vector for each column. Unseen categories encode as all zeros."""
        empty_vector = array_to_vector(expr("CAST(array() AS ARRAY<DOUBLE>)"))
        columns = [column for column, labels in self.categories.items() if labels]
        indexed_df = self.numbers(df).withColumns(
            {f"{c}_hot": empty_vector for c in self.categories if c not in columns}
        )
        if not columns:
            return indexed_df
        encoder = OneHotEncoder(
            inputCols=[f"{c}_idx" for c in columns],
            outputCols=[f"{c}_hot" for c in columns],
        )
        return encoder.fit(indexed_df).transform(indexed_df)


class IncidentEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``features`` to a batch or streaming DataFrame of raw incidents. Never reads the ``arrest`` label.

    Incidents with a missing timestamp or location get NaN in the slots derived from it.
    """

    categories = Param(
        Params._dummy(),
        "categories",
        "the kept categories of each categorical input, in slot order",
    )
    numerics = Param(
        Params._dummy(),
        "numerics",
        "the kept numeric inputs, in slot order",
        TypeConverters.toListString,
    )
    trainingRows = Param(
        Params._dummy(),
        "trainingRows",
        "how many rows it was fitted on",
        TypeConverters.toInt,
    )

    @keyword_only
    def __init__(
        self,
        *,
        categories: dict | None = None,
        numerics: list | None = None,
        trainingRows: int = 0,
    ):
        super().__init__()
        self._set(**self._input_kwargs)
        self._coder: CategoryIndexer | None = None

    @property
    def training_rows(self) -> int:
        return self.getOrDefault(self.trainingRows)

    def known_categories(self, column: str) -> list[str]:
        return self.getOrDefault(self.categories).get(column, [])

    def slots(self) -> list[tuple[str, str]]:
        """Return the input column and feature name of each slot, such as ``('beat', 'beat=0111')``."""
        return [
            *(
                (column, f"{column}={label}")
                for column, labels in self.getOrDefault(self.categories).items()
                for label in labels
            ),
            *((name, name) for name in self.getOrDefault(self.numerics)),
        ]

    def narrowed(self, inputs: Sequence[str]) -> "IncidentEncoderModel":
        """Return a model restricted to ``inputs``. Equivalent to refitting, as slots are selected independently."""
        categories = {
            name: self.known_categories(name)
            for name in inputs
            if self.known_categories(name)
        }
        numerics = [name for name in inputs if name in self.getOrDefault(self.numerics)]
        if not (categories or numerics):
            raise ValueError(_NO_VARIANCE_MESSAGE)
        return IncidentEncoderModel(
            categories=categories, numerics=numerics, trainingRows=self.training_rows
        )

    def coded_columns(self) -> list[str]:
        """Return the names of the columns added by :meth:`code_inputs`."""
        index_cols = [PLACE + column for column in self.getOrDefault(self.categories)]
        return index_cols + [NUMBER + name for name in self.getOrDefault(self.numerics)]

    def _category_coder(self) -> CategoryIndexer:
        categories = self.getOrDefault(self.categories)
        if self._coder is None or self._coder.categories != categories:
            self._coder = CategoryIndexer(categories)
        return self._coder

    def code_inputs(self, inputs: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like :meth:`encode_inputs`, but return one column per input with its category index or numeric value."""
        index_exprs = [
            f"int({column}_idx) AS {PLACE}{column}"
            for column in self.getOrDefault(self.categories)
        ]
        numeric_exprs = [
            f"double({name}) AS {NUMBER}{name}"
            for name in self.getOrDefault(self.numerics)
        ]
        return (
            self._category_coder()
            .numbers(inputs)
            .selectExpr(*keep, *index_exprs, *numeric_exprs)
        )

    def encode_inputs(self, inputs: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Encode the output of :func:`select_feature_inputs`, returning the ``keep`` columns and ``features``."""
        input_cols = [
            f"{column}_hot" for column in self.getOrDefault(self.categories)
        ] + self.getOrDefault(self.numerics)
        assembler = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
        assembled_df = assembler.transform(self._category_coder().one_hot(inputs))
        # Drop per-slot metadata so plans stay small and trees split binary slots on thresholds, which is faster.
        return assembled_df.select(
            *keep, col("features").alias("features", metadata={})
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encode_inputs(
            select_feature_inputs(dataset, keep=["struct(*) AS _incident"]),
            keep=["_incident.*"],
        )


class IncidentEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns categories and selects slots by variance from raw training incidents with a timestamp and location."""

    varianceThreshold = Param(
        Params._dummy(),
        "varianceThreshold",
        "slots with no more variance than this are dropped",
        TypeConverters.toFloat,
    )
    inputs = Param(
        Params._dummy(),
        "inputs",
        "the inputs to make slots of, in order",
        TypeConverters.toListString,
    )
    maxSlots = Param(
        Params._dummy(),
        "maxSlots",
        "more slots than this are an error",
        TypeConverters.toInt,
    )
    prepared = Param(
        Params._dummy(),
        "prepared",
        "whether the rows hold inputs already",
        TypeConverters.toBoolean,
    )

    @keyword_only
    def __init__(
        self,
        *,
        varianceThreshold: float = 0.0,
        inputs: list[str] = INPUTS,
        maxSlots: int = MAX_SLOTS,
        prepared: bool = False,
    ):
        super().__init__()
        self._setDefault(
            varianceThreshold=0.0, inputs=INPUTS, maxSlots=MAX_SLOTS, prepared=False
        )
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> IncidentEncoderModel:
        threshold, inputs, max_slots = map(
            self.getOrDefault, (self.varianceThreshold, self.inputs, self.maxSlots)
        )
        if not self.isSet(self.maxSlots):
            max_slots = int(
                dataset.sparkSession.conf.get(MAX_SLOTS_SETTING, str(max_slots))
            )
        stats_df = compute_slot_statistics(
            dataset, threshold, inputs, self.getOrDefault(self.prepared)
        )
        slots = stats_df.filter("kept").limit(max_slots + 1).collect()
        if len(slots) > max_slots:
            raise ValueError(
                f"More than {max_slots} categories: raise maxSlots or {MAX_SLOTS_SETTING}, or drop an input"
            )
        sorted_slots = sorted(
            slots, key=lambda slot: (slot.input_no, -slot.row_count, slot.category)
        )
        if not sorted_slots:
            raise ValueError(_NO_VARIANCE_MESSAGE)
        categories: dict[str, list[str]] = {}
        for slot in sorted_slots:
            if slot.category is not None:
                categories.setdefault(slot.input, []).append(slot.category)
        numerics = [slot.input for slot in sorted_slots if slot.category is None]
        return IncidentEncoderModel(
            categories=categories, numerics=numerics, trainingRows=sorted_slots[0].rows
        )


def unpack_sparse_vector(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """Replace a sparse or dense vector column with the arrays ``slots`` and ``slot_values``."""
    return (
        df.withColumn(vector_col, unwrap_udt(vector_col))
        .selectExpr(
            "*",
            f"coalesce({vector_col}.indices, sequence(0, size({vector_col}.values) - 1)) AS slots",
            f"{vector_col}.values AS slot_values",
        )
        .drop(vector_col)
    )
