"""DuckDB SQL for the expected output of the spend streams after all line items are processed."""

from spendcast.plans.inputs_sql import KEYS, SERIES_CTES, counted, sum_money_sql

DAILY_TOTALS_SQL = f"{SERIES_CTES} SELECT * FROM daily"

QUALIFIED_PROFILES_SQL = f"""{SERIES_CTES}, eleventh AS (
    SELECT {KEYS}, booking_date AS qualified_on FROM daily
    QUALIFY row_number() OVER (PARTITION BY {KEYS} ORDER BY booking_date) = 11
)
SELECT {KEYS}, no_of_days, no_of_weeks, no_of_months, last_purchase_date, qualified_on, selected
FROM assessed LEFT JOIN eleventh USING ({KEYS})
"""

MONTH_CLOSE_SQL = f"""{SERIES_CTES}, delayed AS (
    SELECT property_name, gross_amount, last_day(booking_date) AS month_end,
        CAST(exported_at AS DATE) - month_end AS delay, coalesce(delay > 7, false) AS late
    FROM dated
)
SELECT property_name, month_end,
    {counted("NOT late")} AS on_time_lines, {sum_money_sql("gross_amount", "NOT late")} AS on_time_amount,
    {counted("late")} AS late_lines, {sum_money_sql("gross_amount", "late")} AS late_amount,
    CAST(max(delay) FILTER (WHERE late) AS INT) AS max_delay_days
FROM delayed GROUP BY ALL
"""

OVERSPEND_ALERTS_SQL = f"""{SERIES_CTES}, running AS (
    SELECT *, last_day(booking_date) AS month_end,
        sum(gross_amount) OVER (PARTITION BY {KEYS}, last_day(booking_date) ORDER BY booking_date) AS so_far
    FROM daily
), months AS (
    SELECT {KEYS}, month_end, {sum_money_sql("gross_amount")} AS amount FROM running GROUP BY ALL
), year_ago AS (
    SELECT {KEYS}, last_day(month_end + INTERVAL 12 MONTH) AS month_end, amount AS year_ago_amount FROM months
)
SELECT {KEYS}, month_end, amount AS gross_amount, year_ago_amount, min(booking_date) AS crossed_on
FROM months JOIN year_ago USING ({KEYS}, month_end) JOIN running USING ({KEYS}, month_end)
WHERE year_ago_amount > 0 AND 2 * amount > 3 * year_ago_amount AND 2 * so_far > 3 * year_ago_amount
GROUP BY {KEYS}, month_end, amount, year_ago_amount
"""
