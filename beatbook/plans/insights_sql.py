"""DuckDB SQL equivalents of the insight jobs."""

from beatbook.plans.shared_sql import (
    ARREST_COUNT,
    IS_COMPLETE,
    HOUR,
    MONTH,
    RATE_AGGREGATES,
    percent,
)


def _rates_sql(key: str, condition: str = "true") -> str:
    return f"SELECT {key}, {RATE_AGGREGATES} FROM incidents WHERE {key} IS NOT NULL AND {condition} GROUP BY {key}"


def _counts(date_part_expr: str) -> str:
    return f"SELECT {date_part_expr}, count(*) AS crime_count FROM incidents WHERE date IS NOT NULL GROUP BY 1"


RATE_BY_DISTRICT = _rates_sql("district")
RATE_BY_YEAR = _rates_sql("year", "year >= 2001")
RATE_BY_AREA = _rates_sql("community_area")
RATE_BY_DOMESTIC = _rates_sql("domestic")
COUNT_BY_HOUR_OF_DAY = _counts(f"{HOUR} AS hour_of_day")
COUNT_BY_MONTH = _counts(f"{MONTH} AS month_num")
TOP_CATEGORIES = """
    SELECT primary_type, count(*) AS crime_count FROM incidents GROUP BY 1
    ORDER BY crime_count DESC, primary_type LIMIT 15
"""

CLASS_BALANCE = f"""
    SELECT arrest, count(*) AS record_count, {percent("count(*)", "(SELECT count(*) FROM incidents)")} AS pct_of_total
    FROM incidents GROUP BY arrest
"""

ALL_SUMMARIES = f"""
    SELECT 'q1' AS insight, district::VARCHAR AS group_value, total_crimes, arrests, arrest_rate
    FROM ({RATE_BY_DISTRICT})
    UNION ALL SELECT 'q2', primary_type, crime_count, NULL, NULL FROM ({TOP_CATEGORIES})
    UNION ALL SELECT 'q3', hour_of_day::VARCHAR, crime_count, NULL, NULL FROM ({COUNT_BY_HOUR_OF_DAY})
    UNION ALL SELECT 'q4', year::VARCHAR, total_crimes, arrests, arrest_rate FROM ({RATE_BY_YEAR})
    UNION ALL SELECT 'q5', month_num::VARCHAR, crime_count, NULL, NULL FROM ({COUNT_BY_MONTH})
    UNION ALL SELECT 'q6', community_area::VARCHAR, total_crimes, arrests, arrest_rate FROM ({RATE_BY_AREA})
    UNION ALL SELECT 'q7', domestic::VARCHAR, total_crimes, arrests, arrest_rate FROM ({RATE_BY_DOMESTIC})
"""


def _build_section_sql(name: str, key: str, rank_expr: str = "NULL") -> str:
    return f"""
        SELECT '{name}' AS section, coalesce(grouped::VARCHAR, 'null') AS group_value, total_crimes AS total, arrests,
            arrest_rate, ({rank_expr})::INT AS list_rank
        FROM (SELECT {key} AS grouped, {RATE_AGGREGATES} FROM incidents WHERE {IS_COMPLETE} GROUP BY 1)
    """


EXPLORATION = f"""
    {_build_section_sql("arrest", "arrest")} UNION ALL {_build_section_sql("year", "year")} UNION ALL {_build_section_sql("hour", HOUR)}
    UNION ALL {_build_section_sql("district", "district", "row_number() OVER (ORDER BY arrest_rate DESC, grouped NULLS LAST)")}
    UNION ALL {_build_section_sql("top_types", "primary_type", "row_number() OVER (ORDER BY total_crimes DESC, grouped)")}
    QUALIFY list_rank <= 15
"""

RATE_CUBE = f"""
    SELECT grouping(year) = 0 AS by_year, grouping(district) = 0 AS by_district, grouping(primary_type) = 0 AS by_type,
        year, district, primary_type, {RATE_AGGREGATES}
    FROM incidents GROUP BY CUBE (year, district, primary_type) HAVING count(*) > 0
"""

RATE_HISTORY = f"""
    WITH rates AS (
        SELECT district, year, {RATE_AGGREGATES} FROM incidents WHERE district IS NOT NULL AND year >= 2001 GROUP BY 1, 2
    )
    SELECT this.*, round(this.arrest_rate - earlier.arrest_rate, 2) AS rate_change,
        (rank() OVER (PARTITION BY this.year ORDER BY this.arrest_rate DESC))::INT AS district_rank
    FROM rates this LEFT JOIN rates earlier ON earlier.district = this.district AND earlier.year = this.year - 1
"""

STANDARDIZED_RATIOS = f"""
    SELECT district, count(*) AS total_crimes, {ARREST_COUNT} AS arrests, sum(share) AS expected_arrests,
        arrests / nullif(expected_arrests, 0) AS arrest_ratio
    FROM (
        SELECT district, arrest, avg(arrest::INT) OVER (PARTITION BY primary_type, year) AS share
        FROM incidents WHERE district IS NOT NULL
    ) GROUP BY district
"""
