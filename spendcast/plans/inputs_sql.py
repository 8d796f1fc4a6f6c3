"""DuckDB SQL shared by most jobs. Each ``*_CTES`` constant is a list of CTEs without a final ``SELECT``."""

KEYS = "property_name, cost_center_name, category_standard, item_name_standard"
LINE_COLUMNS = """booking_date, gross_amount, category, category_id, property_name, item_name, stand_name,
    cost_center_name, cost_center"""
UNIQUE_ID = f"concat_ws('__', {KEYS})"
MONEY_TYPE = "DECIMAL(38,2)"

_WHITESPACE_PATTERN = r"[\s\x0b\x1c-\x1f\x85\p{Z}]+"


def strip_sql(column: str) -> str:
    return f"regexp_replace({column}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalise_id_sql(column: str) -> str:
    return rf"regexp_replace({strip_sql(column)}, '\.0$', '')"


def sum_money_sql(amount: str, condition: str = "true") -> str:
    return (
        f"CAST(coalesce(sum({amount}) FILTER (WHERE {condition}), 0) AS {MONEY_TYPE})"
    )


def counted(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


BOOKING_DAY = r"""CAST(CASE
    WHEN regexp_matches(booking_date, '^0000|/0000$') THEN NULL
    WHEN regexp_full_match(booking_date, '\d{4}-\d\d-\d\d') THEN try_strptime(booking_date, '%Y-%m-%d')
    WHEN regexp_full_match(booking_date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
        THEN try_strptime(booking_date, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(booking_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(booking_date, '%m/%d/%Y')
END AS DATE)"""

CURATION_CTES = f"""
WITH lines AS (
    SELECT {strip_sql("booking_date")} AS booking_date, gross_amount,
        {strip_sql("category")} AS category, {strip_sql("category_id")} AS category_id,
        {strip_sql("property_name")} AS property_name, lower({strip_sql("item_name")}) AS item_name,
        {strip_sql("stand_name")} AS stand_name, {strip_sql("cost_center_name")} AS cost_center_name,
        {strip_sql("cost_center")} AS cost_center, exported_at
    FROM purchase_lines
), mapping AS (
    SELECT DISTINCT lower({strip_sql("item_name")}) AS item_name,
        lower({strip_sql("item_name_standard")}) AS item_name_standard,
        {strip_sql("category_standard")} AS category_standard, {normalise_id_sql("remove_flag")} AS remove_flag,
        {normalise_id_sql("category_id_standard")} AS category_id_standard
    FROM item_mapping
), active AS (
    SELECT * EXCLUDE (remove_flag), coalesce(
        category_id_standard IN (SELECT {normalise_id_sql("category_id")} FROM approved_categories), false
    ) AS approved
    FROM mapping WHERE remove_flag = '0'
), curated AS (
    SELECT lines.*, category_standard, item_name_standard, category_id_standard
    FROM lines JOIN active ON lines.item_name IS NOT DISTINCT FROM active.item_name
    WHERE approved
)"""

SERIES_CTES = f"""{CURATION_CTES}, dated AS (
    SELECT * FROM (
        SELECT * REPLACE (
            {BOOKING_DAY} AS booking_date,
            coalesce(property_name, 'nan') AS property_name,
            coalesce(cost_center_name, 'nan') AS cost_center_name,
            coalesce(category_standard, 'nan') AS category_standard,
            coalesce(item_name_standard, 'nan') AS item_name_standard)
        FROM curated)
    WHERE booking_date IS NOT NULL
), daily AS (
    SELECT {KEYS}, booking_date, count(*) AS line_count, {sum_money_sql("gross_amount")} AS gross_amount
    FROM dated GROUP BY ALL
), horizon AS (
    SELECT max(booking_date) AS latest_date, last_day(max(booking_date)) AS cutoff FROM daily
), profile AS (
    SELECT {KEYS}, count(*) AS no_of_days,
        count(DISTINCT (isoyear(booking_date), week(booking_date))) AS no_of_weeks,
        count(DISTINCT (year(booking_date), month(booking_date))) AS no_of_months,
        min(booking_date) AS first_day, max(booking_date) AS last_purchase_date,
        (SELECT latest_date FROM horizon) AS latest_date, (SELECT cutoff FROM horizon) AS cutoff
    FROM daily GROUP BY {KEYS}
), assessed AS (
    SELECT *, CAST(datediff('month', last_purchase_date, latest_date) AS INT) AS months_difference,
        no_of_days >= 11 AND months_difference < 4 AS selected,
        no_of_days < 21 OR months_difference >= 4 AS unselected
    FROM profile
)"""

# Daily, weekly and monthly panels, zero-filled up to each series' cutoff. Requires a preceding CTE named "chosen".
GAP_FILL_CTES = f"""every_day AS (
    SELECT {KEYS}, cutoff, first_day,
        CAST(unnest(generate_series(first_day, cutoff, INTERVAL 1 DAY)) AS DATE) AS booking_date
    FROM chosen
), day_panel AS (
    SELECT every_day.*, CAST(coalesce(gross_amount, 0) AS {MONEY_TYPE}) AS gross_amount,
        last_day(booking_date) AS month_end, booking_date + CAST(7 - isodow(booking_date) AS INT) AS sunday
    FROM every_day LEFT JOIN daily USING ({KEYS}, booking_date)
), week_panel AS (
    SELECT {KEYS}, cutoff, month_end,
        CASE WHEN sunday > month_end AND first_day <= sunday - 7 THEN sunday - 7 ELSE sunday END AS week_end,
        CAST(count(*) AS INT) AS day_count, {sum_money_sql("gross_amount")} AS gross_amount
    FROM day_panel GROUP BY ALL
), month_panel AS (
    SELECT {KEYS}, cutoff, month_end, {sum_money_sql("gross_amount")} AS gross_amount FROM day_panel GROUP BY ALL
)"""

PANEL_CTES = (
    f"{SERIES_CTES}, chosen AS (SELECT * FROM assessed WHERE selected), {GAP_FILL_CTES}"
)
