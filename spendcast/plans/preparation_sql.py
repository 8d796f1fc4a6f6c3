"""DuckDB SQL reference queries for the preparation jobs."""

from spendcast.plans.inputs_sql import (
    KEYS,
    MONEY_TYPE,
    PANEL_CTES,
    SERIES_CTES,
    UNIQUE_ID,
    counted,
    sum_money_sql,
)

DAILY_SPEND_SQL = f"""{SERIES_CTES}
SELECT {KEYS}, booking_date, {UNIQUE_ID} AS unique_id, line_count, gross_amount FROM daily
"""

SERIES_PROFILE_SQL = (
    f"{SERIES_CTES} SELECT * EXCLUDE (first_day, selected, unselected) FROM assessed"
)

ID_LISTS_SQL = f"""{SERIES_CTES}
SELECT {KEYS}, 'selected' AS list_name, {UNIQUE_ID} AS unique_id FROM assessed WHERE selected
UNION ALL
SELECT {KEYS}, 'unselected', {UNIQUE_ID} FROM assessed WHERE unselected
"""

DAILY_PANEL_SQL = (
    f"{PANEL_CTES} SELECT {KEYS}, booking_date, gross_amount FROM day_panel"
)

WEEKLY_PANEL_SQL = f"{PANEL_CTES} SELECT * EXCLUDE (cutoff) FROM week_panel"

MONTHLY_PANEL_SQL = f"{PANEL_CTES} SELECT * EXCLUDE (cutoff) FROM month_panel"

WEEK_OF_MONTH_SQL = f"""{PANEL_CTES}
SELECT {KEYS}, month_end,
    CAST(1 + datediff('day', date_trunc('month', booking_date), sunday) // 7 AS INT) AS week_number,
    sunday AS week_end, concat(isoyear(booking_date), '-', week(booking_date)) AS iso_week,
    isodow(month_end) = 7 AS month_ends_on_sunday,
    CAST(count(*) AS INT) AS day_count, {sum_money_sql("gross_amount")} AS gross_amount
FROM day_panel GROUP BY ALL
"""

UNSELECTED_MONTHLY_SQL = f"""{SERIES_CTES}, every_month AS (
    SELECT {KEYS}, selected,
        last_day(unnest(generate_series(date_trunc('month', first_day), cutoff, INTERVAL 1 MONTH))) AS month_end
    FROM assessed WHERE unselected
), bought AS (
    SELECT {KEYS}, last_day(booking_date) AS month_end, sum(gross_amount) AS amount FROM daily GROUP BY ALL
)
SELECT {KEYS}, month_end, CAST(coalesce(amount, 0) AS {MONEY_TYPE}) AS gross_amount, selected AS also_selected
FROM every_month LEFT JOIN bought USING ({KEYS}, month_end)
"""

FIRST_WEEKS_SQL = f"""{PANEL_CTES}
SELECT {KEYS}, CAST(row_number() OVER (PARTITION BY {KEYS} ORDER BY week_end, month_end) AS INT) AS row_no,
    month_end, week_end, gross_amount
FROM week_panel QUALIFY row_no <= 5
"""

SORTED_WEEKS_SQL = f"""{PANEL_CTES}, merged AS (
    SELECT {KEYS}, week_end, {UNIQUE_ID} AS unique_id, {sum_money_sql("gross_amount")} AS gross_amount
    FROM week_panel GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY unique_id, {KEYS}, week_end) AS sort_position FROM merged
"""

SERIES_WEEKS_SQL = f"""{PANEL_CTES}
SELECT {KEYS}, month_end, week_end, gross_amount FROM week_panel
WHERE {UNIQUE_ID} = 'Grand Orvanelle__Central Kitchen__Waters & Juices__table water'
"""

PANEL_SUMMARY_SQL = f"""{PANEL_CTES}, periods AS (
    SELECT {KEYS}, 'daily' AS grain, cutoff, booking_date AS period_end, gross_amount AS amount FROM day_panel
    UNION ALL SELECT {KEYS}, 'weekly', cutoff, week_end, gross_amount FROM week_panel
    UNION ALL SELECT {KEYS}, 'monthly', cutoff, month_end, gross_amount FROM month_panel
)
SELECT {KEYS}, grain, cutoff, min(period_end) AS first_date, max(period_end) AS last_date,
    count(*) AS row_count, {counted("amount = 0")} AS zero_rows, {sum_money_sql("amount")} AS gross_amount
FROM periods GROUP BY ALL
"""
