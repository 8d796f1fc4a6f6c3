"""DuckDB SQL for the expected output of the feature stream after all records are processed."""

from spendcast.plans.features_sql import FEATURE_CTES

SCORED_RECORDS_SQL = f"""{FEATURE_CTES}, first_unseen AS (
    SELECT split_name, row_id, arg_min(column_name, column_no) AS unseen_column FROM unseen GROUP BY ALL
)
SELECT row_id, unseen_column IS NULL AS accepted, unseen_column, features
FROM records LEFT JOIN first_unseen USING (split_name, row_id) LEFT JOIN vectors USING (split_name, row_id)
WHERE split_name = 'test'
"""
