"""DuckDB SQL equivalents of the sheet row jobs."""

SHEET_BODIES = """
headers AS (SELECT file_name, sheet_name, cells AS header FROM sheet_rows WHERE row_idx = 1),
bodies AS (
    SELECT *, coalesce(list_count(cells), 0) = 0 AS is_blank,
           min(row_idx) FILTER (is_blank) OVER (PARTITION BY file_name, sheet_name) AS blank_row
    FROM sheet_rows LEFT JOIN headers USING (file_name, sheet_name)
    WHERE row_idx >= 2
),
data_rows AS (FROM bodies WHERE blank_row IS NULL OR row_idx < blank_row),
kept_rows AS (FROM bodies WHERE blank_row IS NULL OR row_idx <= blank_row + 1)"""

CLEAN_HEADER = """
[replace(replace(translate(name, '_#' || chr(10), '   '), '  ', ' '), '  ', ' ') FOR name IN header]"""

_AMOUNT_EXPRS = """
trim(cells[list_position(header, 'Column4')], ' ') AS amount_text,
CASE WHEN regexp_full_match(amount_text, '-?[0-9]{1,16}([.][0-9]{1,2})?')
     THEN try_cast(amount_text AS DECIMAL(18, 2)) END AS amount"""

SHEET_ROW_WINDOW = f"""
WITH {SHEET_BODIES}
SELECT file_name, sheet_name, row_idx,
       [CASE WHEN header[i + 1] IS NULL THEN 'Unnamed: ' || i
             ELSE concat(header[i + 1], '.' || nullif(len([n FOR n IN header[:i] IF n = header[i + 1]]), 0))
        END FOR i IN range(len(header))] AS column_names,
       [cells[i + 1] FOR i IN range(len(header))] AS cells
FROM bodies
WHERE header IS NOT NULL AND row_idx <= 11
"""

SHEET_FOOTER_CUT = f"""
WITH {SHEET_BODIES}
SELECT file_name, sheet_name, row_idx, is_blank, cells FROM kept_rows
"""

SELECT_WANTED_COLUMNS = f"""
WITH {SHEET_BODIES},
chosen AS (
    SELECT *, {CLEAN_HEADER} AS clean,
           [w FOR w IN ['Column4', 'Column1', 'Review Note', 'Cost Centre', 'Batch Ref']
              IF list_contains(clean, w)] AS column_names
    FROM bodies
)
SELECT file_name, sheet_name, row_idx, column_names,
       [cells[list_position(clean, w)] FOR w IN column_names] AS column_values
FROM chosen
"""

FOOTER_TOTAL_CHECK = f"""
WITH {SHEET_BODIES},
amounts AS (SELECT *, coalesce(row_idx < blank_row, true) AS is_data, {_AMOUNT_EXPRS} FROM bodies)
SELECT file_name, sheet_name, count(*) FILTER (is_data) AS data_rows,
       coalesce(sum(amount) FILTER (is_data), 0)::DECIMAL(28, 2) AS computed_total,
       max(amount) FILTER (row_idx = blank_row + 1) AS stated_total,
       CASE WHEN stated_total IS NULL THEN 'no_total' WHEN stated_total = computed_total THEN 'match'
            ELSE 'mismatch' END AS status,
       count(*) FILTER (row_idx > blank_row + 1 AND NOT is_blank) AS cut_rows
FROM (SELECT DISTINCT file_name, sheet_name FROM sheet_rows) LEFT JOIN amounts USING (file_name, sheet_name)
GROUP BY file_name, sheet_name
"""

REPEATED_STATEMENT_LINES = f"""
WITH {SHEET_BODIES},
lines AS (
    SELECT *, {_AMOUNT_EXPRS},
           cells[:list_max([i FOR i IN generate_series(1, len(cells)) IF cells[i] IS NOT NULL])] AS line
    FROM data_rows
)
SELECT file_name, sheet_name, line AS cells, min(row_idx) AS first_row_idx, max(row_idx) AS last_row_idx,
       count(*) AS copies, sum(amount) - max(amount) AS repeated_amount
FROM lines
GROUP BY file_name, sheet_name, line
HAVING copies > 1
"""

QUANTITY_EXPRS = """
trim(cells[list_position(header, 'Column3')], ' ') AS quantity_text,
CASE WHEN regexp_full_match(quantity_text, '-?[0-9]{1,9}')
     THEN try_cast(quantity_text AS BIGINT) END AS quantity"""

_ENTRY_DATE_EXPRS = """
trim(cells[list_position(header, 'Column2')], ' ') AS date_text,
CASE WHEN regexp_full_match(date_text, '[0-9]{5}') THEN DATE '1899-12-30' + try_cast(date_text AS INTEGER)
     WHEN regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text >= '0001'
     THEN try_cast(date_text AS DATE) END AS entry_date"""

TYPED_ROWS_LOAD = f"""
WITH {SHEET_BODIES},
typed AS (SELECT *, {_ENTRY_DATE_EXPRS}, {QUANTITY_EXPRS}, {_AMOUNT_EXPRS} FROM data_rows)
SELECT file_name, sheet_name, row_idx, entry_date, quantity, amount,
       [name FOR name IN [CASE WHEN date_text IS NOT NULL AND entry_date IS NULL THEN 'Column2' END,
                          CASE WHEN quantity_text IS NOT NULL AND quantity IS NULL THEN 'Column3' END,
                          CASE WHEN amount_text IS NOT NULL AND amount IS NULL THEN 'Column4' END]
             IF name IS NOT NULL] AS bad_columns
FROM typed
"""

# The exact counts that approx_column_profile estimates.
EXACT_COLUMN_PROFILE = f"""
WITH {SHEET_BODIES},
names AS (SELECT DISTINCT file_name, sheet_name, unnest(header) AS header_name FROM headers),
entries AS (
    SELECT *, cells[list_position(header, header_name)] AS cell
    FROM names LEFT JOIN data_rows USING (file_name, sheet_name)
    WHERE header_name IS NOT NULL
)
SELECT header_name, count(DISTINCT (file_name, sheet_name)) AS sheet_count, count(row_idx) AS row_count,
       count(cell) AS filled_count, max(length(cell)) AS max_length, count(DISTINCT cell) AS approx_values
FROM entries
GROUP BY header_name
"""
