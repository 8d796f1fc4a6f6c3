"""DuckDB SQL for the actuals reported with the main forecast. The fitted models have no SQL equivalent."""

from spendcast.plans.inputs_sql import KEYS, PANEL_CTES, UNIQUE_ID, sum_money_sql

MONTHLY_ACTUALS_SQL = f"""{PANEL_CTES}, fittable AS (
    SELECT * EXCLUDE (month_end) FROM week_panel QUALIFY count(*) OVER (PARTITION BY {KEYS}) >= 2
)
SELECT {KEYS}, {UNIQUE_ID} AS unique_id, last_day(week_end) AS month_end,
    {sum_money_sql("gross_amount")} AS gross_amount
FROM fittable WHERE week_end <= cutoff GROUP BY ALL
"""
