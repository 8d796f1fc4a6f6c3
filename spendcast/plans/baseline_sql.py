"""DuckDB reference queries for the year-ago baseline jobs."""

from spendcast.plans.inputs_sql import (
    GAP_FILL_CTES,
    KEYS,
    MONEY_TYPE,
    PANEL_CTES,
    SERIES_CTES,
    counted,
    sum_money_sql,
)

_RUN_KEYS = f"{KEYS}, cutoff"

_FORECAST_CTES = f"""sundays AS (
    SELECT {_RUN_KEYS}, week_end, sum(gross_amount) AS amount FROM week_panel GROUP BY ALL
), last_sundays AS (
    SELECT {_RUN_KEYS}, max(week_end) AS week_end FROM sundays GROUP BY ALL
), forecast_calendar AS (
    SELECT {_RUN_KEYS}, week_end, false AS is_future FROM sundays
    UNION ALL
    SELECT {_RUN_KEYS}, week_end + CAST(7 * unnest(range(1, 53)) AS INT), true FROM last_sundays
), year_ago AS (
    SELECT forecast_calendar.*, CAST(coalesce(amount, 0) AS {MONEY_TYPE}) AS predicted,
        row_number() OVER (PARTITION BY {_RUN_KEYS} ORDER BY week_end) - 1 AS place,
        count(*) OVER (PARTITION BY {_RUN_KEYS}) AS weeks
    FROM forecast_calendar
    LEFT JOIN (SELECT * REPLACE (week_end + 364 AS week_end) FROM sundays) USING ({_RUN_KEYS}, week_end)
), offers AS (
    SELECT {_RUN_KEYS}, negative.place, negative.weeks, donor.place - negative.place AS step,
        CAST(donor.predicted AS DOUBLE) AS offer
    FROM year_ago AS negative JOIN year_ago AS donor USING ({_RUN_KEYS})
    WHERE negative.predicted < 0 AND donor.predicted >= 0
), nearest_donors AS (
    SELECT {_RUN_KEYS}, place,
        min(-step) FILTER (WHERE step < 0) AS back, arg_max(offer, step) FILTER (WHERE step < 0) AS earlier,
        min(step) FILTER (WHERE step > 0) AS ahead, arg_min(offer, step) FILTER (WHERE step > 0) AS later
    FROM offers GROUP BY ALL
), outermost_donors AS (
    SELECT {_RUN_KEYS}, place, -min(step) AS back, arg_min(offer, step) AS earlier,
        max(step) AS ahead, arg_max(offer, step) AS later
    FROM offers JOIN nearest_donors AS near USING ({_RUN_KEYS}, place)
    WHERE near.back + near.ahead IS NOT NULL AND abs(step) <= greatest(near.back, near.ahead)
        AND greatest(near.back, near.ahead) <= least(place, weeks - 1 - place)
    GROUP BY ALL
), repairs AS (
    SELECT {_RUN_KEYS}, week_end, predicted,
        coalesce((earlier / (back + 1) + later / (ahead + 1)) / (1 / (back + 1) + 1 / (ahead + 1)),
            CAST(predicted AS DOUBLE)) AS repaired,
        back IS NOT NULL AS was_repaired
    FROM year_ago LEFT JOIN outermost_donors USING ({_RUN_KEYS}, place)
), aligned AS (
    SELECT {_RUN_KEYS}, coalesce(month_end, last_day(week_end)) AS month_end, week_end, gross_amount,
        repaired AS predicted
    FROM repairs LEFT JOIN week_panel USING ({_RUN_KEYS}, week_end)
), summed_months AS (
    SELECT {_RUN_KEYS}, last_day(week_end) AS label, {sum_money_sql("gross_amount")} AS actual, sum(predicted) AS expected
    FROM aligned GROUP BY ALL
), outlook AS (
    SELECT {_RUN_KEYS}, label AS month_end, if(label <= cutoff, 'actual', 'forecast') AS kind,
        if(label <= cutoff, actual, NULL) AS gross_amount,
        if(label <= cutoff, NULL, round(greatest(expected, 0), 6)) AS predicted
    FROM summed_months
)"""

_BASELINE_CTES = f"{PANEL_CTES}, {_FORECAST_CTES}"

YEAR_AGO_WEEKLY_SQL = (
    f"{_BASELINE_CTES} SELECT {KEYS}, week_end, is_future, predicted FROM year_ago"
)

REPAIRED_WEEKS_SQL = f"{_BASELINE_CTES} SELECT * EXCLUDE (cutoff) FROM repairs"

NEAREST_REPAIRS_SQL = f"""{_BASELINE_CTES}
SELECT {KEYS}, week_end, predicted, CAST(back AS INT) AS left_distance, CAST(ahead AS INT) AS right_distance,
    coalesce((earlier / (back + 1) + later / (ahead + 1)) / (1 / (back + 1) + 1 / (ahead + 1)),
        CAST(predicted AS DOUBLE)) AS repaired
FROM year_ago LEFT JOIN nearest_donors USING ({_RUN_KEYS}, place) WHERE predicted < 0
"""

NEGATIVE_WEEK_COUNTS_SQL = f"""{_BASELINE_CTES}
SELECT {KEYS}, count(*) AS week_count, {counted("predicted < 0")} AS negative_count,
    {counted("was_repaired")} AS repaired_count,
    {sum_money_sql("predicted", "predicted < 0 AND NOT was_repaired")} AS unrepaired_amount
FROM repairs GROUP BY ALL
"""

ALIGNED_WEEKS_SQL = f"{_BASELINE_CTES} SELECT * EXCLUDE (cutoff) FROM aligned"

YEAR_AGO_MONTHLY_SQL = f"{_BASELINE_CTES} SELECT * EXCLUDE (cutoff) FROM outlook"

OUTLOOK_ROLLUP_SQL = f"""{_BASELINE_CTES}
SELECT CASE WHEN property_name IS NULL THEN 'total' WHEN cost_center_name IS NULL THEN 'property'
        WHEN category_standard IS NULL THEN 'cost_center' ELSE 'category' END AS level_name,
    property_name, cost_center_name, category_standard, month_end, kind, count(*) AS series_count,
    sum(gross_amount) AS gross_amount, sum(predicted) AS predicted
FROM outlook GROUP BY month_end, kind, ROLLUP (property_name, cost_center_name, category_standard)
"""

FORECAST_VINTAGES_SQL = f"""{SERIES_CTES}, runs AS (
    SELECT last_day(cutoff - to_months(unnest([0, 1, 2]))) AS cutoff FROM horizon
), known AS (
    SELECT {_RUN_KEYS}, count(*) AS no_of_days, min(booking_date) AS first_day, max(booking_date) AS last_bought
    FROM daily JOIN runs ON booking_date <= cutoff GROUP BY ALL
), chosen AS (
    SELECT * FROM known
    QUALIFY no_of_days >= 11 AND datediff('month', last_bought, max(last_bought) OVER (PARTITION BY cutoff)) < 4
), {GAP_FILL_CTES}, {_FORECAST_CTES}, vintages AS (
    SELECT cutoff, {KEYS}, month_end, predicted FROM outlook WHERE kind = 'forecast'
)
SELECT vintages.*, previous.predicted AS previous_predicted
FROM vintages
LEFT JOIN (SELECT * REPLACE (last_day(cutoff + 1) AS cutoff) FROM vintages) AS previous
    USING ({_RUN_KEYS}, month_end)
"""
