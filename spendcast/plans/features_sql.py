"""DuckDB SQL for the feature statistics and the transformed exam records and purchase lines."""

from spendcast.plans.inputs_sql import BOOKING_DAY, CURATION_CTES
from spendcast.schema import (
    EXAM_CATEGORICAL_COLUMNS,
    EXAM_NUMERIC_COLUMNS,
    PURCHASE_CATEGORICAL_COLUMNS,
)


def _unpivot_sql(columns: tuple[str, ...]) -> str:
    return f"""SELECT split_name, row_id, unnest(range({len(columns)})) AS column_no,
        unnest({list(columns)}) AS column_name, unnest([{", ".join(columns)}]) AS cell FROM records"""


FEATURE_CTES = f"""
WITH records AS (
    SELECT 'train' AS split_name, * FROM exam_train UNION ALL BY NAME SELECT 'test' AS split_name, * FROM exam_test
), scores AS (
    SELECT * REPLACE (if(isfinite(cell), cell, NULL) AS cell) FROM ({_unpivot_sql(EXAM_NUMERIC_COLUMNS)})
), levels AS (
    {_unpivot_sql(EXAM_CATEGORICAL_COLUMNS)}
), medians AS (
    SELECT column_name, median(cell) AS fill_number FROM scores
    WHERE split_name = 'train' AND cell IS NOT NULL GROUP BY ALL
), level_counts AS (
    SELECT column_name, cell, count(*) AS uses FROM levels
    WHERE split_name = 'train' AND cell IS NOT NULL GROUP BY ALL
), modes AS (
    SELECT column_name, first(cell ORDER BY uses DESC, cell) AS fill_level FROM level_counts GROUP BY ALL
), filled_scores AS (
    SELECT *, coalesce(cell, fill_number) AS filled FROM scores JOIN medians USING (column_name)
), filled_levels AS (
    SELECT *, coalesce(cell, fill_level) AS filled FROM levels JOIN modes USING (column_name)
), level_shares AS (
    SELECT column_no, column_name, filled, fill_level, count(*) / (SELECT count(*) FROM exam_train) AS p
    FROM filled_levels WHERE split_name = 'train' GROUP BY column_no, column_name, filled, fill_level
), unordered AS (
    SELECT 0 AS block, column_no, column_name, NULL AS level, fill_number, NULL AS fill_level,
        avg(filled) AS center, if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale
    FROM filled_scores WHERE split_name = 'train' GROUP BY column_no, column_name, fill_number
    UNION ALL
    SELECT 1, column_no, column_name, filled, NULL, fill_level, 0, if(p = 1, 1, sqrt(p * (1 - p)))
    FROM level_shares
), fitted AS (
    SELECT CAST(row_number() OVER (ORDER BY block, column_no, level) - 1 AS INT) AS feature_position,
        * EXCLUDE (block, column_no)
    FROM unordered
), unseen AS (
    SELECT * FROM filled_levels
    ANTI JOIN fitted ON fitted.column_name = filled_levels.column_name AND level = filled
), elements AS (
    SELECT split_name, row_id, feature_position, (filled - center) / scale AS element
    FROM filled_scores JOIN fitted USING (column_name)
    UNION ALL
    SELECT split_name, row_id, feature_position, if(filled = level, 1 / scale, 0)
    FROM filled_levels JOIN fitted USING (column_name)
), vectors AS (
    SELECT split_name, row_id,
        coalesce(list(element ORDER BY feature_position) FILTER (WHERE element IS NOT NULL), []) AS features,
        if(isfinite(any_value(math_score)), any_value(math_score), NULL) AS math_score
    FROM records ANTI JOIN unseen USING (split_name, row_id) LEFT JOIN elements USING (split_name, row_id)
    GROUP BY split_name, row_id
)"""

FEATURE_STATISTICS_SQL = f"{FEATURE_CTES} SELECT * FROM fitted"

FEATURE_VECTORS_SQL = f"{FEATURE_CTES} SELECT * FROM vectors"

FEATURE_MATRIX_SQL = f"""{FEATURE_CTES}
SELECT split_name, row_id, list_append(features, math_score) AS matrix_row FROM vectors
"""

UNSEEN_LEVELS_SQL = f"""{FEATURE_CTES}
SELECT column_name, filled AS level, count(*) AS row_count, min(row_id) AS first_row_id FROM unseen GROUP BY ALL
"""

_IMPUTED_COLUMNS = ", ".join(
    f"""(SELECT any_value(coalesce(cell, {fill_column})) FROM {values_cte} AS cells LEFT JOIN {fill_cte} USING (column_name)
        WHERE column_name = '{column}' AND cells.split_name = records.split_name AND cells.row_id = records.row_id
    ) AS {column}"""
    for values_cte, fill_cte, fill_column, columns in (
        ("scores", "medians", "fill_number", EXAM_NUMERIC_COLUMNS),
        ("levels", "modes", "fill_level", EXAM_CATEGORICAL_COLUMNS),
    )
    for column in columns
)

IMPUTED_RECORDS_SQL = f"""{FEATURE_CTES}, gaps AS (
    SELECT split_name, row_id FROM filled_scores WHERE cell IS NULL
    UNION ALL SELECT split_name, row_id FROM filled_levels WHERE cell IS NULL
)
SELECT split_name, row_id, {_IMPUTED_COLUMNS},
    (SELECT CAST(count(*) AS INT) FROM gaps
        WHERE gaps.split_name = records.split_name AND gaps.row_id = records.row_id) AS filled_count
FROM records
"""

_PURCHASE_LEVEL_COLUMNS = ", ".join(PURCHASE_CATEGORICAL_COLUMNS)

SPARSE_PURCHASES_SQL = f"""{CURATION_CTES}, dated AS (
    SELECT * FROM (SELECT {BOOKING_DAY} AS booking_date, {_PURCHASE_LEVEL_COLUMNS}, gross_amount FROM curated)
    WHERE booking_date IS NOT NULL
), records AS MATERIALIZED (
    SELECT row_number() OVER () AS line_no, *, CAST(booking_date - DATE '1970-01-01' AS DOUBLE) AS day,
        if(datediff('month', booking_date, max(booking_date) OVER ()) >= 7, 'train', 'test') AS split_name
    FROM dated
), days AS (
    SELECT count(*) AS train_rows, avg(day) AS center, if(min(day) = max(day), 1, stddev_pop(day)) AS scale
    FROM records WHERE split_name = 'train'
), cells AS (
    SELECT line_no, split_name, unnest(range({len(PURCHASE_CATEGORICAL_COLUMNS)})) AS column_no, unnest([{_PURCHASE_LEVEL_COLUMNS}]) AS cell
    FROM records
), modes AS (
    SELECT column_no, first(cell ORDER BY uses DESC, cell) AS fill_level
    FROM (SELECT column_no, cell, count(*) AS uses FROM cells WHERE split_name = 'train' GROUP BY ALL)
    WHERE cell IS NOT NULL GROUP BY ALL
), filled AS (
    SELECT line_no, split_name, column_no, coalesce(cell, fill_level) AS level FROM cells JOIN modes USING (column_no)
), fitted AS (
    SELECT column_no, level, count(*) / (SELECT train_rows FROM days) AS p,
        CAST(row_number() OVER (ORDER BY column_no, level) AS INT) AS position
    FROM filled WHERE split_name = 'train' GROUP BY column_no, level
), entries AS (
    SELECT line_no, 0 AS position, (day - center) / scale AS value FROM records, days WHERE train_rows > 0
    UNION ALL
    SELECT line_no, position, if(p = 1, 1, 1 / sqrt(p * (1 - p))) FROM filled LEFT JOIN fitted USING (column_no, level)
), vectors AS (
    SELECT line_no, list(position ORDER BY position) AS feature_positions,
        list(value ORDER BY position) AS feature_values
    FROM entries GROUP BY line_no HAVING count(position) = count(*)
)
SELECT split_name, booking_date, {_PURCHASE_LEVEL_COLUMNS}, (SELECT CAST(count(*) + 1 AS INT) FROM fitted) AS feature_count,
    feature_positions, feature_values, gross_amount
FROM records JOIN vectors USING (line_no)
"""
