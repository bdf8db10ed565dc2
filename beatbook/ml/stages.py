"""Reusable pipeline stages. Every setting is a ``Param``, so it is persisted with the pipeline."""

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.functions.geo import to_ecef
from beatbook.functions.times import cyclical_encode
from beatbook.functions.values import quoted


def _with_suffixed_columns(
    df: DataFrame, prefix: str, suffixes: tuple[str, ...], exprs: tuple[str, ...]
) -> DataFrame:
    return df.withColumns(
        {
            f"{prefix}_{suffix}": F.expr(expr)
            for suffix, expr in zip(suffixes, exprs, strict=True)
        }
    )


class CyclicalEncoder(
    Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Encodes a periodic column as ``<outputCol>_sin`` and ``<outputCol>_cos``, so hour 23 is adjacent to hour 0."""

    period = Param(
        Params._dummy(), "period", "the length of one cycle", TypeConverters.toFloat
    )

    @keyword_only
    def __init__(
        self,
        *,
        inputCol: str | None = None,
        outputCol: str | None = None,
        period: float = 24.0,
    ):
        super().__init__()
        self._setDefault(period=24.0)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = cyclical_encode(
            quoted(self.getInputCol()), self.getOrDefault(self.period)
        )
        return _with_suffixed_columns(
            dataset, self.getOutputCol(), ("sin", "cos"), exprs
        )


class EarthCentredEncoder(
    Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds ``<outputCol>_x``, ``_y`` and ``_z``: Earth-centred, Earth-fixed (ECEF) coordinates in metres."""

    latitudeCol = Param(
        Params._dummy(),
        "latitudeCol",
        "the latitude in degrees",
        TypeConverters.toString,
    )
    longitudeCol = Param(
        Params._dummy(),
        "longitudeCol",
        "the longitude in degrees",
        TypeConverters.toString,
    )

    @keyword_only
    def __init__(
        self,
        *,
        latitudeCol: str = "latitude",
        longitudeCol: str = "longitude",
        outputCol: str = "ecef",
    ):
        super().__init__()
        self._setDefault(
            latitudeCol="latitude", longitudeCol="longitude", outputCol="ecef"
        )
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        coordinate_cols = (
            quoted(self.getOrDefault(param))
            for param in (self.latitudeCol, self.longitudeCol)
        )
        return _with_suffixed_columns(
            dataset, self.getOutputCol(), ("x", "y", "z"), to_ecef(*coordinate_cols)
        )


def time_encoders() -> list[CyclicalEncoder]:
    """Return cyclical encoders for the ``hour_of_day``, ``day_of_week`` and ``month`` columns."""
    return [
        CyclicalEncoder(inputCol="hour_of_day", outputCol="hour", period=24),
        CyclicalEncoder(inputCol="day_of_week", outputCol="day", period=7),
        CyclicalEncoder(inputCol="month", outputCol="month", period=12),
    ]
