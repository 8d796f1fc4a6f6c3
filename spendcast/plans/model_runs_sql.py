"""DuckDB SQL equivalents of the linear trend runs and route validation."""

from spendcast.plans.inputs_sql import (
    KEYS,
    PANEL_CTES,
    SERIES_CTES,
    UNIQUE_ID,
    counted,
    strip_sql,
)

_TREND_LINE_CTES = f"""{PANEL_CTES}, points AS (
    SELECT {KEYS}, week_end, CAST(gross_amount AS DOUBLE) AS y,
        week_end - max(week_end) OVER (PARTITION BY {KEYS}) AS x
    FROM week_panel
), fitted AS (
    SELECT {KEYS}, count(*) AS weeks, max(week_end) AS last_week,
        regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points GROUP BY ALL
), future AS (
    SELECT *, CAST(7 * unnest(range(1, 53)) AS INT) AS x FROM fitted WHERE weeks >= 52
), line_months AS (
    SELECT {KEYS}, last_day(last_week + x) AS month_end, 'line' AS model_name,
        round(greatest(sum(intercept + slope * x), 0), 6) AS predicted
    FROM future GROUP BY ALL
)"""

TREND_LINE_SQL = f"{_TREND_LINE_CTES} SELECT * FROM line_months"

FAILED_SERIES_SQL = f"""{_TREND_LINE_CTES}
SELECT {KEYS}, model_name, {UNIQUE_ID} AS unique_id, {UNIQUE_ID} || ', ' || model_name AS log_line,
    concat('ValueError: the model needs ', needed, ' rows, and the series has ', weeks) AS error
FROM fitted JOIN (VALUES ('line', 52), ('long_line', 104)) AS models (model_name, needed) ON weeks < needed
"""

RUN_STATUS_SQL = f"""{_TREND_LINE_CTES}
SELECT {KEYS}, if(weeks < 52, 'failed', 'done') AS status, count(predicted) AS prediction_rows,
    sum(predicted) AS predicted_total
FROM fitted LEFT JOIN line_months USING ({KEYS}) GROUP BY ALL
"""

ROUTE_CHECK_SQL = f"""{SERIES_CTES}, routes AS (
    SELECT {strip_sql("model_routes.unique_id")} AS id, {strip_sql("model_routes.model_name")} AS model,
        count(*) AS listed_count
    FROM model_routes WHERE unique_id IS NOT NULL AND model_name IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT id AS unique_id, model AS model_name, listed_count, count(no_of_days) AS series_count,
        {counted("selected")} AS selected_count
    FROM routes LEFT JOIN assessed ON id = {UNIQUE_ID} GROUP BY ALL
)
SELECT *, CASE
    WHEN model_name NOT IN ('weekly_additive', 'monthly_additive', 'zero_inflated', 'daily_boosted')
        THEN 'unknown_model'
    WHEN series_count = 0 THEN 'no_series' WHEN selected_count = 0 THEN 'not_selected' ELSE 'ok'
END AS status
FROM matched
"""
