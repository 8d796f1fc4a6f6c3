"""DuckDB reference queries for the baseline backtest."""

from spendcast.plans.inputs_sql import (
    KEYS,
    MONEY_TYPE,
    SERIES_CTES,
    UNIQUE_ID,
    sum_money_sql,
)


def _trailing_mean_sql(months: int) -> str:
    """Return SQL for the trailing mean of monthly spend.

    Uses integer cents because DuckDB divides decimals as doubles. Rounding of negative means does not
    matter, as they are later clipped to 0.
    """
    cents = f"CAST(100 * sum(amount) FILTER (WHERE step > -{months}) AS HUGEINT)"
    return f"CAST((2 * {cents} + {months}) // {2 * months} AS DECIMAL(30,0)) * 0.01"


_BACKTEST_CTES = f"""{SERIES_CTES}, stepped AS (
    SELECT *, 7 + datediff('month', (SELECT cutoff FROM horizon), booking_date) AS step FROM daily
), tested AS (
    SELECT {KEYS} FROM stepped WHERE step <= 0 GROUP BY ALL
    HAVING count(*) >= 11 AND (SELECT max(step) FROM stepped WHERE step <= 0) - max(step) < 4
), spend AS (
    SELECT {KEYS}, step, {sum_money_sql("gross_amount")} AS amount
    FROM (SELECT *, unnest(range(-11, 7)) AS step FROM tested) LEFT JOIN stepped USING ({KEYS}, step)
    GROUP BY ALL
), levels AS (
    SELECT {KEYS}, 'last_month' AS model_name, amount AS guess FROM spend WHERE step = 0
    UNION ALL SELECT {KEYS}, 'mean_3', {_trailing_mean_sql(3)} FROM spend WHERE step <= 0 GROUP BY {KEYS}
    UNION ALL SELECT {KEYS}, 'mean_12', {_trailing_mean_sql(12)} FROM spend WHERE step <= 0 GROUP BY {KEYS}
), guesses AS (
    SELECT *, unnest(range(1, 7)) AS step FROM levels
    UNION ALL SELECT {KEYS}, 'year_ago', amount, step + 12 FROM spend WHERE step <= -6
), scores AS (
    SELECT {KEYS}, model_name, {sum_money_sql("amount")} AS actual, {sum_money_sql("greatest(guess, 0)")} AS predicted,
        CAST(sum(abs(amount - greatest(guess, 0))) AS {MONEY_TYPE}) AS abs_error
    FROM guesses JOIN spend USING ({KEYS}, step) GROUP BY ALL
)"""

BASELINE_SCORES_SQL = f"{_BACKTEST_CTES} SELECT * FROM scores"

BEST_BASELINE_SQL = f"""{_BACKTEST_CTES}
SELECT {KEYS}, {UNIQUE_ID} AS unique_id, model_name, abs_error,
    lead(model_name) OVER ranking AS runner_up, lead(abs_error) OVER ranking AS runner_up_error,
    if(actual > 0, CAST(abs_error AS DOUBLE) / CAST(actual AS DOUBLE), NULL) AS relative_error
FROM scores WINDOW ranking AS (PARTITION BY {KEYS} ORDER BY abs_error, model_name)
QUALIFY row_number() OVER ranking = 1
"""
