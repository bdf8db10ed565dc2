"""DuckDB SQL equivalents of the feature engineering jobs."""

from beatbook.plans.shared_sql import (
    IS_COMPLETE,
    FILL_UNKNOWN_TEMPLATE,
    HOUR,
    IS_TRAINING,
    MONTH,
    WEEKDAY,
    unpivot_categoricals,
)
from beatbook.schema import CATEGORICAL_COLUMNS


def _cyclical_encoding_sql(name: str, expr: str, period: int) -> str:
    return ", ".join(
        f"round({trig_fn}(2 * pi() * {expr} / {period}), 9) AS {name}_{trig_fn}"
        for trig_fn in ("sin", "cos")
    )


_HOUR_AND_DAY = f"{_cyclical_encoding_sql('hour', HOUR, 24)}, {_cyclical_encoding_sql('day', WEEKDAY, 7)}"
_CYCLICAL_FEATURES = f"{_HOUR_AND_DAY}, {_cyclical_encoding_sql('month', MONTH, 12)}"
_PRIME_VERTICAL_RADIUS = (
    "(6378137 / sqrt(1 - 6.69437999014e-3 * sin(radians(latitude)) ** 2))"
)
EARTH_CENTRED = f"""
    {_PRIME_VERTICAL_RADIUS} * cos(radians(latitude)) * cos(radians(longitude)) AS ecef_x,
    {_PRIME_VERTICAL_RADIUS} * cos(radians(latitude)) * sin(radians(longitude)) AS ecef_y,
    {_PRIME_VERTICAL_RADIUS} * (1 - 6.69437999014e-3) * sin(radians(latitude)) AS ecef_z
"""
_FILLED_CATEGORICALS = ", ".join(
    f"{FILL_UNKNOWN_TEMPLATE.format(column)} AS {column}"
    for column in CATEGORICAL_COLUMNS
)
_FILLED_NUMERICS = ", ".join(
    f"coalesce({column}, -1)::DOUBLE AS {column}"
    for column in ("district", "community_area", "x_coordinate", "y_coordinate")
)

FEATURE_VIEW = f"""
    SELECT id, case_number, epoch_ms(date) AS crime_date, * EXCLUDE (id, case_number, date, updated_on),
        {HOUR} AS hour_of_day, {WEEKDAY} AS day_of_week, {MONTH} AS month_of_year,
        quarter(epoch_ms(date))::INT AS quarter_of_year, {_HOUR_AND_DAY}, arrest::INT AS arrest_flag
    FROM incidents WHERE {IS_COMPLETE}
"""

MODEL_INPUT = f"""
    SELECT id, {_FILLED_CATEGORICALS}, {_FILLED_NUMERICS}, latitude, longitude, domestic::INT::DOUBLE AS domestic,
        {HOUR} AS hour_of_day, {WEEKDAY} AS day_of_week, {MONTH} AS month, arrest::INT::DOUBLE AS label
    FROM incidents WHERE {IS_COMPLETE}
"""

CYCLICAL_TIMES = f"SELECT id, {_CYCLICAL_FEATURES} FROM incidents"

EARTH_CENTRED_POSITIONS = f"SELECT id, {EARTH_CENTRED} FROM incidents"

_CATEGORY_INDEX_CTES = f"""
    complete AS (SELECT *, {IS_TRAINING} AS is_training FROM incidents WHERE {IS_COMPLETE}),
    categories AS ({unpivot_categoricals("complete", FILL_UNKNOWN_TEMPLATE)}),
    numbered AS (
        SELECT column_name, category, count(*) AS row_count,
            (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT AS category_no
        FROM categories WHERE is_training GROUP BY 1, 2
    )
"""

CATEGORY_INDEX = f"WITH {_CATEGORY_INDEX_CTES} SELECT * FROM numbered"

ONE_HOT_SLOTS = f"""
    WITH {_CATEGORY_INDEX_CTES}, arrivals AS (SELECT DISTINCT * FROM incident_updates)
    SELECT update_id, column_name, (SELECT count(*) FROM numbered n WHERE n.column_name = a.column_name)::INT AS width,
        category_no AS hot_slot
    FROM ({unpivot_categoricals("arrivals", FILL_UNKNOWN_TEMPLATE)}) a LEFT JOIN numbered USING (column_name, category)
"""

_INPUT_ORDER = """[
    'primary_type', 'iucr', 'location_description', 'beat', 'district', 'community_area', 'x_coordinate',
    'y_coordinate',
    'domestic', 'hour_sin', 'hour_cos', 'day_sin', 'day_cos', 'month_sin', 'month_cos', 'ecef_x', 'ecef_y', 'ecef_z'
]"""
_SLOTS = f"""
    {_CATEGORY_INDEX_CTES},
    numerics AS (
        UNPIVOT (
            SELECT id, is_training, {_FILLED_NUMERICS}, domestic::INT::DOUBLE AS domestic, {_CYCLICAL_FEATURES}, {EARTH_CENTRED}
            FROM complete
        )
        ON COLUMNS(* EXCLUDE (id, is_training)) INTO NAME feature_name VALUE slot_value
    ),
    variances AS (
        SELECT column_name AS input, category_no, column_name || '=' || category AS feature_name,
            CASE WHEN row_count = n THEN 0 ELSE (row_count - row_count * row_count / n) / (n - 1) END AS slot_variance
        FROM (SELECT *, sum(row_count) OVER (PARTITION BY column_name) AS n FROM numbered)
        UNION ALL
        SELECT feature_name, 0, feature_name,
            CASE WHEN count(DISTINCT slot_value) = 1 THEN 0 ELSE var_samp(slot_value) END
        FROM numerics WHERE is_training GROUP BY feature_name
    ),
    raw AS (
        SELECT (row_number() OVER (ORDER BY list_position({_INPUT_ORDER}, input), category_no) - 1)::INT AS raw_slot,
            feature_name, slot_variance, slot_variance > 0 AS kept
        FROM variances
    ),
    slots AS (
        SELECT *, CASE WHEN kept THEN (row_number() OVER (PARTITION BY kept ORDER BY raw_slot) - 1)::INT END
            AS kept_slot FROM raw
    )
"""

SLOT_VARIANCES = f"WITH {_SLOTS} SELECT * FROM slots"

NON_ZERO_SLOTS = f"""
    WITH {_SLOTS}
    SELECT id, kept_slot AS slot, slot_value, CASE WHEN is_training THEN 'train' ELSE 'test' END AS split,
        arrest::INT::DOUBLE AS label
    FROM (
        SELECT id, feature_name, slot_value FROM numerics
        UNION ALL SELECT id, column_name || '=' || category, 1 FROM categories
    ) JOIN slots USING (feature_name) JOIN complete USING (id)
    WHERE kept AND slot_value != 0
"""

_PILOT_INDEXES = {
    "primary_type_idx": "primary_type",
    "iucr_idx": "iucr",
    "loc_desc_idx": "location_description",
    "beat_idx": "beat",
    "district_idx": "district",
    "comm_area_idx": "community_area",
}
_PILOT_COUNTS = ", ".join(
    f"count({column}) OVER (PARTITION BY {column}) AS {name}_rows"
    for name, column in _PILOT_INDEXES.items()
)
_PILOT_RANKS = ", ".join(
    f"(dense_rank() OVER (ORDER BY {name}_rows DESC, {column}::VARCHAR) - 1)::INT AS {name}"
    for name, column in _PILOT_INDEXES.items()
)

PILOT_FEATURES = f"""
    SELECT * FROM (
        SELECT id, {_CYCLICAL_FEATURES}, {_PILOT_RANKS}, x_coordinate::DOUBLE AS x_coordinate,
            y_coordinate::DOUBLE AS y_coordinate,
            latitude, longitude, domestic::INT::DOUBLE AS domestic, arrest::INT AS arrest_flag
        FROM (SELECT *, {_PILOT_COUNTS} FROM incidents WHERE {IS_COMPLETE})
    ) WHERE x_coordinate IS NOT NULL AND y_coordinate IS NOT NULL
"""
