"""DuckDB reference queries for the data quality audits."""

from turnout.plans.quality.sources import PROFILED_TABLES
from turnout.plans.sql import (
    DURATION_STATISTICS,
    WITH_SOURCES,
    outlier_bounds_sql,
    trim_outliers_sql,
)
from turnout.sources.layouts import Layout


def column_profile_sql(table: str, layout: Layout) -> str:
    """Build a subquery for the data type, row count and non-null count of each column in a table."""
    column_queries = []
    for field in layout.fields:
        value_expr = (
            f"nullif({field.stored}::TEXT, 'nan')"
            if field.type == "double"
            else field.stored
        )
        column_queries.append(
            f"""SELECT '{field.stored}' AS column_name, '{field.type}' AS data_type,
                count(*) AS row_count, count({value_expr}) AS non_null_count FROM {table}"""
        )
    return f"({' UNION ALL '.join(column_queries)})"


SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, * FROM {column_profile_sql(table.name, table)}"
    for table in PROFILED_TABLES
)

ALARM_LEVEL_CENSUS = f"""{WITH_SOURCES}
SELECT alarm_level, severity, regexp_replace(alarm_level, '^[0-9]+ - ', '') AS description,
    count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM nyc GROUP BY alarm_level, severity
"""

APPROX_BUSIEST_FIRE_BOXES = """
SELECT fire_box, count(*) AS estimated_count FROM nyc_incidents WHERE fire_box IS NOT NULL
GROUP BY fire_box QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
"""

DURATION_FENCES = WITH_SOURCES + " UNION ALL ".join(
    f"""
    SELECT '{rule}' AS rule, f.*,
        (SELECT count(*) FROM {source} WHERE {column} < f.lower_s) AS below_count,
        (SELECT count(*) FROM {source} WHERE {column} > f.upper_s) AS above_count
    FROM {outlier_bounds_sql(source, column)} f"""
    for rule, source, column in (
        ("nyc_response", "eligible", "response_s"),
        ("sf_response", "(FROM positive WHERE city = 'sf')", "response_s"),
        ("sf_handling", "(FROM once_trimmed WHERE city = 'sf')", "handling_s"),
    )
)

CLEANING_RULE_COMPARISON = f"""{WITH_SOURCES},
timed AS (FROM incidents WHERE response_s IS NOT NULL AND handling_s IS NOT NULL),
cleaned AS (
    SELECT 'untrimmed' AS rule, * FROM timed
    UNION ALL SELECT 'response_trim', * FROM {trim_outliers_sql("timed", "response_s")}
    UNION ALL SELECT 'double_trim', * FROM twice_trimmed),
cases AS (
    SELECT city, unnest(['untrimmed', 'response_trim', 'double_trim']) AS rule
    FROM (VALUES ('nyc'), ('sf')) AS cities(city))
SELECT city, rule, {DURATION_STATISTICS}, count(response_s) AS incident_count
FROM cases LEFT JOIN cleaned USING (city, rule) GROUP BY city, rule
"""

RESPONSE_HISTOGRAM = f"""{WITH_SOURCES}
SELECT city, year, ceil(response_s / 30)::BIGINT * 30 AS bin_end_s, count(*) AS incident_count,
    sum(count(*)) OVER (PARTITION BY city, year ORDER BY bin_end_s)
        / sum(count(*)) OVER (PARTITION BY city, year) AS share_within
FROM incidents WHERE response_s IS NOT NULL GROUP BY city, year, bin_end_s
"""
