"""Incident field definitions and constraints, and the schemas of all input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition. ``limit`` is the maximum length in characters for text and the bit width for integers."""

    name: str
    kind: str
    limit: int | None = None
    required: bool = False

    def data_type(self, time_type: DataType) -> DataType:
        if self.kind == "whole":
            return LongType() if self.limit > 32 else IntegerType()
        return {
            "text": StringType(),
            "double": DoubleType(),
            "boolean": BooleanType(),
            "time": time_type,
        }[self.kind]


# Incident columns in source CSV order, with the staging table's constraints.
FIELDS = (
    Field("id", "whole", 64, required=True),
    Field("case_number", "text", 20),
    Field("date", "time"),
    Field("block", "text", 200),
    Field("iucr", "text", 10),
    Field("primary_type", "text", 50, required=True),
    Field("description", "text", 300),
    Field("location_description", "text", 100),
    Field("arrest", "boolean", required=True),
    Field("domestic", "boolean", required=True),
    Field("beat", "text", 10),
    Field("district", "whole", 16),
    Field("ward", "whole", 16),
    Field("community_area", "whole", 16),
    Field("fbi_code", "text", 10),
    Field("x_coordinate", "whole", 32),
    Field("y_coordinate", "whole", 32),
    Field("year", "whole", 16),
    Field("updated_on", "time"),
    Field("latitude", "double"),
    Field("longitude", "double"),
    Field("location", "text", 300),
)

COLUMNS = [field.name for field in FIELDS]
REQUIRED_COLUMNS = [field.name for field in FIELDS if field.required]
TIME_COLUMNS = [field.name for field in FIELDS if field.kind == "time"]
CATEGORICAL_COLUMNS = ["primary_type", "iucr", "location_description", "beat"]

# Expected year range of the source data.
FIRST_YEAR = 2001
LAST_YEAR = 2026


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Staging stores timestamps without a time zone; the warehouse and the feed store epoch milliseconds.
STAGING = _struct(
    **{field.name: field.data_type(TimestampNTZType()) for field in FIELDS}
)
INCIDENTS = _struct(**{field.name: field.data_type(LongType()) for field in FIELDS})
INCIDENT_UPDATES = StructType(
    _struct(update_id=LongType(), published_at=TimestampNTZType()).fields
    + INCIDENTS.fields
)
EXTRACT_LINES = _struct(
    line_id=LongType(), file_name=StringType(), line_no=LongType(), line=StringType()
)
HOLDOUT_SCORES = _struct(
    id=LongType(),
    model=StringType(),
    label=DoubleType(),
    probability=DoubleType(),
    year=IntegerType(),
    district=IntegerType(),
    primary_type=StringType(),
)
AREA_BOUNDARIES = _struct(
    community_area=LongType(),
    area_name=StringType(),
    ring=ArrayType(_struct(latitude=DoubleType(), longitude=DoubleType())),
)
