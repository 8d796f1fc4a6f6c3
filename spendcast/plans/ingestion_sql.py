"""DuckDB SQL equivalents of the ingestion jobs."""

from spendcast.plans.inputs_sql import (
    BOOKING_DAY,
    CURATION_CTES,
    LINE_COLUMNS,
    strip_sql,
)

CURATED_LINES_SQL = f"{CURATION_CTES} SELECT * EXCLUDE (exported_at) FROM curated"

ITEM_LINES_SQL = f"{CURATED_LINES_SQL} WHERE item_name_standard = 'rice long grain'"

ACTIVE_MAPPING_SQL = f"{CURATION_CTES} SELECT * FROM active"

CORRECTED_LINES_SQL = f"""{CURATION_CTES}, pairs AS (
    SELECT DISTINCT lower({strip_sql("wrong_name")}) AS wrong, lower({strip_sql("right_name")}) AS fixed
    FROM name_fixes
), fixes AS (
    SELECT wrong, any_value(fixed) AS fixed FROM pairs WHERE wrong <> '' AND pairs.fixed <> ''
    GROUP BY wrong HAVING count(*) = 1
)
SELECT lines.* EXCLUDE (exported_at) REPLACE (coalesce(fixed, item_name) AS item_name),
    coalesce(fixed <> wrong, false) AS corrected
FROM lines LEFT JOIN fixes ON item_name = wrong
"""

INVALID_LINES_SQL = f"""
WITH cleaned AS (
    SELECT stored, {strip_sql("booking_date")} AS booking_date FROM purchase_lines AS stored
), assessed AS (
    SELECT stored.*, concat_ws(',',
        CASE WHEN coalesce(booking_date, '') = '' THEN 'no_date'
            WHEN {BOOKING_DAY} IS NULL THEN 'bad_date' END,
        CASE WHEN stored.gross_amount IS NULL THEN 'no_amount' END,
        CASE WHEN coalesce({strip_sql("stored.item_name")}, '') = '' THEN 'no_item' END,
        CASE WHEN coalesce({strip_sql("stored.property_name")}, '') = '' THEN 'no_property' END,
        CASE WHEN coalesce({strip_sql("stored.cost_center_name")}, '') = '' THEN 'no_cost_center' END
    ) AS faults
    FROM cleaned
)
SELECT {LINE_COLUMNS}, faults FROM assessed WHERE faults <> ''
"""
