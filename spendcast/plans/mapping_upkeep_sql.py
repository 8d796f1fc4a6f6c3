"""DuckDB SQL equivalents of the mapping reports."""

from spendcast.plans.inputs_sql import (
    BOOKING_DAY,
    CURATION_CTES,
    MONEY_TYPE,
    counted,
    strip_sql,
    sum_money_sql,
)

UNMAPPED_ITEMS_SQL = f"""{CURATION_CTES}, dropped AS (
    SELECT item_name, count(*) AS line_count, {sum_money_sql("gross_amount")} AS gross_amount,
        count(DISTINCT property_name) AS property_count, max({BOOKING_DAY}) AS last_booking_date
    FROM lines ANTI JOIN active ON lines.item_name IS NOT DISTINCT FROM active.item_name
    GROUP BY item_name
)
SELECT item_name,
    if(EXISTS (FROM mapping WHERE mapping.item_name IS NOT DISTINCT FROM dropped.item_name),
        'withdrawn', 'unknown') AS reason,
    * EXCLUDE (item_name)
FROM dropped
"""

MAPPING_CONFLICTS_SQL = f"""{CURATION_CTES}, conflicts AS (
    SELECT item_name, count(*) AS mapping_count, {counted("approved")} AS approved_count
    FROM active GROUP BY item_name HAVING count(*) > 1
), bought AS (
    SELECT conflicts.*, count(one) AS line_count, {sum_money_sql("gross_amount")} AS gross_amount
    FROM conflicts
    LEFT JOIN (SELECT *, 1 AS one FROM lines) AS line ON conflicts.item_name IS NOT DISTINCT FROM line.item_name
    GROUP BY ALL
)
SELECT *, CAST(if(approved_count = 0, 0, gross_amount * (approved_count - 1)) AS {MONEY_TYPE}) AS excess_amount
FROM bought
"""

NAME_SUGGESTIONS_SQL = f"""{CURATION_CTES}, known AS (
    SELECT DISTINCT item_name AS name FROM mapping WHERE item_name <> ''
), suspects AS (
    SELECT item_name AS name, count(*) AS line_count
    FROM lines ANTI JOIN known ON item_name = known.name
    ANTI JOIN name_fixes ON item_name = lower({strip_sql("wrong_name")})
    WHERE item_name <> '' GROUP BY item_name
), pairs AS (
    -- levenshtein counts bytes, so the non-ASCII characters of a pair stand in as unused capitals.
    SELECT suspects.name, line_count, known.name AS known_name, coalesce(array_to_string(
        list_distinct(regexp_extract_all(suspects.name || known.name, '[^[:ascii:]]')), ''), '') AS wide
    FROM suspects JOIN known ON length(known.name) BETWEEN length(suspects.name) - 2 AND length(suspects.name) + 2
), measured AS (
    SELECT *, levenshtein(translate(name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        translate(known_name, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS edits
    FROM pairs
)
SELECT name AS item_name, first(known_name ORDER BY edits, known_name) AS suggested_name,
    CAST(min(edits) AS INT) AS distance, count(*) AS candidate_count, line_count
FROM measured WHERE edits <= 2 GROUP BY name, line_count
"""

_LINK_CTES = f"""{CURATION_CTES.replace("WITH", "WITH RECURSIVE", 1)}, links AS (
    SELECT DISTINCT item_name AS origin, item_name_standard AS target FROM active
    WHERE item_name IS NOT NULL AND item_name_standard IS NOT NULL
)"""

MAPPING_CHAINS_SQL = f"""{_LINK_CTES}, exits AS (
    SELECT origin, count(*) AS targets, any_value(target) AS target FROM links GROUP BY origin
), walks (item_name, reached, visited) AS (
    SELECT origin, origin, CAST([] AS VARCHAR[]) FROM exits
    UNION ALL
    SELECT item_name, target, list_append(visited, reached) FROM walks JOIN exits ON reached = origin
    WHERE targets = 1 AND target <> origin AND NOT list_contains(visited, reached)
), ends AS (
    SELECT *, list_contains(visited, reached) AS ring FROM walks
    QUALIFY row_number() OVER (PARTITION BY item_name ORDER BY len(visited) DESC) = 1
)
SELECT item_name, CASE WHEN ring THEN 'ring' WHEN targets > 1 THEN 'ambiguous' ELSE 'resolved' END AS status,
    if(ring, NULL, reached) AS final_name, CAST(if(ring, NULL, len(visited)) AS INT) AS hops
FROM ends LEFT JOIN exits ON reached = origin
"""

LINKED_ITEMS_SQL = f"""{_LINK_CTES}, both_ways AS (
    SELECT origin, target FROM links UNION SELECT target, origin FROM links
), reach (item_name_standard, name) AS (
    SELECT target, target FROM links
    UNION
    SELECT item_name_standard, target FROM reach JOIN both_ways ON name = origin
), marked AS (
    SELECT *, name IN (SELECT target FROM links) AS is_standard FROM reach
)
SELECT item_name_standard, min(name) FILTER (WHERE is_standard) AS group_name,
    {counted("is_standard")} AS standard_count, count(*) AS name_count
FROM marked GROUP BY item_name_standard
"""
