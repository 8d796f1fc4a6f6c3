"""DuckDB reference queries for the audit jobs."""

from spendcast.plans.inputs_sql import (
    BOOKING_DAY,
    CURATION_CTES,
    KEYS,
    LINE_COLUMNS,
    MONEY_TYPE,
    PANEL_CTES,
    SERIES_CTES,
    UNIQUE_ID,
    counted,
    normalise_id_sql,
    strip_sql,
    sum_money_sql,
)

_SERIES_COUNTS = f"count(*), count(DISTINCT ({KEYS}))"

STAGE_COUNTS_SQL = f"""{PANEL_CTES}
SELECT 'approved_categories' AS stage, count(*) AS row_count, CAST(NULL AS BIGINT) AS series_count
FROM approved_categories
UNION ALL SELECT 'purchase_lines', count(*), NULL FROM purchase_lines
UNION ALL SELECT 'active_item_mapping', count(*), NULL FROM active
UNION ALL SELECT 'curate_purchases', count(*), NULL FROM curated
UNION ALL SELECT 'daily_spend', {_SERIES_COUNTS} FROM daily
UNION ALL SELECT 'selected', {_SERIES_COUNTS} FROM daily JOIN assessed USING ({KEYS}) WHERE selected
UNION ALL SELECT 'unselected', {_SERIES_COUNTS} FROM daily JOIN assessed USING ({KEYS}) WHERE unselected
UNION ALL SELECT 'daily_panel', {_SERIES_COUNTS} FROM day_panel
UNION ALL SELECT 'weekly_panel', {_SERIES_COUNTS} FROM week_panel
UNION ALL SELECT 'monthly_panel', {_SERIES_COUNTS} FROM month_panel
"""

RECONCILIATION_SQL = f"""{CURATION_CTES}, matched AS (
    SELECT *,
        (SELECT count(*) FROM mapping WHERE mapping.item_name IS NOT DISTINCT FROM lines.item_name) AS listed,
        (SELECT count(*) FROM active WHERE active.item_name IS NOT DISTINCT FROM lines.item_name) AS in_force,
        (SELECT count(*) FROM active WHERE active.item_name IS NOT DISTINCT FROM lines.item_name AND approved)
            AS copies
    FROM lines
), outcomes AS (
    SELECT coalesce(property_name, 'nan') AS property_name, gross_amount AS amount, copies,
        CASE WHEN listed = 0 THEN 'unknown' WHEN in_force = 0 THEN 'withdrawn' WHEN copies = 0 THEN 'unapproved'
            WHEN {BOOKING_DAY} IS NULL THEN 'undated' ELSE 'kept' END AS outcome
    FROM matched
)
SELECT property_name, outcome, count(*) AS line_count, {sum_money_sql("amount")} AS gross_amount,
    CAST(sum(copies) AS BIGINT) AS curated_rows, {sum_money_sql("amount * copies")} AS curated_amount
FROM outcomes GROUP BY ALL
"""

CATEGORY_MOVES_SQL = f"""{CURATION_CTES}, booked AS (
    SELECT *, {normalise_id_sql("category_id")} AS booked_category_id FROM curated
)
SELECT booked_category_id, category_id_standard,
    booked_category_id IS DISTINCT FROM category_id_standard AS moved, count(*) AS line_count,
    {sum_money_sql("gross_amount")} AS gross_amount, count(DISTINCT item_name) AS item_count
FROM booked GROUP BY ALL
"""

DUPLICATE_LINES_SQL = f"""{CURATION_CTES}
SELECT {LINE_COLUMNS}, count(*) AS copies, count(DISTINCT exported_at) AS export_count,
    CAST(coalesce(gross_amount * (count(*) - 1), 0) AS {MONEY_TYPE}) AS extra_amount
FROM lines GROUP BY {LINE_COLUMNS} HAVING count(*) > 1
"""

CANCELLED_LINES_SQL = f"""{SERIES_CTES}
SELECT {KEYS}, item_name, booking_date, abs(gross_amount) AS amount,
    least({counted("gross_amount > 0")}, {counted("gross_amount < 0")}) AS cancelled_count
FROM dated GROUP BY ALL HAVING cancelled_count > 0
"""

SPEND_SPIKES_SQL = f"""{SERIES_CTES}
SELECT {KEYS}, booking_date, gross_amount,
    quantile_disc(gross_amount, 0.5) OVER (PARTITION BY {KEYS}) AS usual_amount
FROM daily JOIN assessed USING ({KEYS}) WHERE selected AND gross_amount > 0
QUALIFY gross_amount >= 25 * usual_amount
"""

SPLIT_IDS_SQL = f"""
WITH ids AS (
    SELECT DISTINCT {strip_sql("unique_id")} AS id FROM model_routes WHERE unique_id IS NOT NULL
), cut AS (
    SELECT id, string_split(id, '__') AS pieces, if(len(pieces) = 4, pieces, NULL) AS four FROM ids
)
SELECT id AS unique_id, CAST(len(pieces) AS INT) AS piece_count, four[1] AS property_name,
    four[2] AS cost_center_name, four[3] AS category_standard, four[4] AS item_name_standard
FROM cut
"""

ID_COLLISIONS_SQL = f"""{SERIES_CTES}, totals AS (
    SELECT {KEYS}, {UNIQUE_ID} AS unique_id, {sum_money_sql("gross_amount")} AS gross_amount FROM daily GROUP BY ALL
)
SELECT {KEYS}, unique_id, count(*) OVER (PARTITION BY unique_id) AS sharing_count,
    string_split(unique_id, '__') = [{KEYS}] AS splits_back, gross_amount
FROM totals QUALIFY sharing_count > 1 OR NOT splits_back
"""
