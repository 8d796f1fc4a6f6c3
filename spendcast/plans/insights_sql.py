"""DuckDB SQL equivalents of the exact (non-approximate) planner reports."""

from spendcast.plans.inputs_sql import (
    KEYS,
    PANEL_CTES,
    SERIES_CTES,
    counted,
    sum_money_sql,
)

_YEAR_CTES = f"""{SERIES_CTES}, aged AS (
    SELECT *, datediff('month', booking_date, (SELECT cutoff FROM horizon)) // 12 AS years_back FROM daily
), yearly AS (
    SELECT {KEYS}, {sum_money_sql("gross_amount", "years_back = 0")} AS recent,
        {sum_money_sql("gross_amount", "years_back = 1")} AS previous_amount
    FROM aged GROUP BY ALL
)"""

FORECAST_COVERAGE_SQL = f"""{_YEAR_CTES}, statuses AS (
    SELECT property_name,
        CASE WHEN months_difference >= 4 THEN 'stale' WHEN no_of_days < 11 THEN 'sparse' ELSE 'selected' END
            AS status,
        count(*) AS series_count, {sum_money_sql("recent")} AS gross_amount
    FROM assessed JOIN yearly USING ({KEYS}) GROUP BY ALL
)
SELECT *, CASE WHEN sum(gross_amount) OVER property > 0
    THEN CAST(gross_amount AS DOUBLE) / CAST(sum(gross_amount) OVER property AS DOUBLE) END AS spend_share
FROM statuses WINDOW property AS (PARTITION BY property_name)
"""

LATE_SPEND_SQL = f"""{SERIES_CTES}, aged AS (
    SELECT property_name, gross_amount, last_day(booking_date) AS month_end,
        max(greatest(CAST(exported_at AS DATE), booking_date)) OVER () AS today, today - booking_date AS age,
        CAST(exported_at AS DATE) - booking_date AS delay
    FROM dated
), delays AS (
    SELECT property_name AS origin, delay, count(*) AS line_count FROM aged
    WHERE age >= 180 AND delay IS NOT NULL GROUP BY ALL
), completeness AS (
    SELECT property_name, age,
        sum(IF(delay <= age, line_count, 0)) / sum(line_count) AS group_share,
        (sum(IF(origin = property_name AND delay <= age, line_count, 0)) + 2000 * group_share)
            / (sum(IF(origin = property_name, line_count, 0)) + 2000) AS arrived
    FROM (SELECT DISTINCT property_name, age FROM aged WHERE age < 180), delays
    GROUP BY property_name, age HAVING arrived > 0
)
SELECT property_name, month_end, {sum_money_sql("gross_amount")} AS booked_amount,
    coalesce(sum(gross_amount / arrived - gross_amount), 0) AS expected_late_amount
FROM aged LEFT JOIN completeness USING (property_name, age) WHERE today - month_end < 180 GROUP BY ALL
"""

SELECTION_HISTORY_SQL = f"""{SERIES_CTES}, replay AS (
    SELECT {KEYS}, month_end, count(*) AS no_of_days,
        CAST(datediff('month', max(booking_date), month_end) AS INT) AS months_difference
    FROM daily JOIN (SELECT DISTINCT last_day(booking_date) AS month_end FROM daily) ON booking_date <= month_end
    GROUP BY {KEYS}, month_end
), states AS (
    SELECT *, no_of_days >= 11 AND months_difference < 4 AS selected FROM replay
)
SELECT {KEYS}, month_end, if(selected, 'entered', 'left') AS change_kind, no_of_days, months_difference
FROM states QUALIFY selected <> lag(selected, 1, false) OVER (PARTITION BY {KEYS} ORDER BY month_end)
"""

DEMAND_PATTERNS_SQL = f"""{PANEL_CTES}, cents AS (
    SELECT {KEYS}, CAST(100 * greatest(gross_amount, 0) AS HUGEINT) AS amount FROM week_panel
), sums AS (
    SELECT {KEYS}, count(*) AS week_count, {counted("amount > 0")} AS buying_weeks,
        nullif(sum(amount), 0) AS total, sum(amount * amount) AS squares
    FROM cents GROUP BY ALL
)
SELECT * EXCLUDE (total, squares), week_count / nullif(buying_weeks, 0) AS mean_interval,
    (buying_weeks * squares - total * total) / (total * total) AS squared_variation,
    CASE WHEN buying_weeks = 0 THEN 'none'
        WHEN mean_interval < 1.32 THEN if(squared_variation < 0.49, 'smooth', 'erratic')
        ELSE if(squared_variation < 0.49, 'intermittent', 'lumpy') END AS "pattern"
FROM sums
"""

TOP_ITEMS_SQL = f"""{_YEAR_CTES}
SELECT property_name, cost_center_name,
    CAST(row_number() OVER (centre ORDER BY recent DESC, item_name_standard, category_standard) AS INT)
        AS item_rank,
    category_standard, item_name_standard, recent AS gross_amount, previous_amount,
    CAST(recent AS DOUBLE) / CAST(sum(recent) OVER centre AS DOUBLE) AS spend_share
FROM yearly WHERE recent > 0 WINDOW centre AS (PARTITION BY property_name, cost_center_name)
QUALIFY item_rank <= 10
"""
