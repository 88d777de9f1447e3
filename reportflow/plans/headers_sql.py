"""DuckDB SQL equivalents of the header reports."""

from reportflow.plans.sheets_sql import CLEAN_HEADER

EXPECTED_NAMES = "['Column' || number FOR number IN range(1, 31)]"

_HEADER_CTES = f"""
headers AS (SELECT file_name, sheet_name, cells AS header FROM sheet_rows WHERE row_idx = 1),
sheets AS (
    SELECT file_name, sheet_name, coalesce(header, []) AS header, {EXPECTED_NAMES} AS expected
    FROM (SELECT DISTINCT file_name, sheet_name FROM sheet_rows) LEFT JOIN headers USING (file_name, sheet_name)
)"""

CLEAN_HEADER_NAMES = f"""
WITH {_HEADER_CTES},
cleaned AS (SELECT *, {CLEAN_HEADER} AS clean_header FROM headers)
SELECT file_name, sheet_name, clean_header,
       len([i FOR i IN generate_series(1, len(header)) IF header[i] <> clean_header[i]]) AS changed_count
FROM cleaned
"""

COLUMN_COUNT_CHECK = f"""
WITH {_HEADER_CTES}
SELECT file_name, sheet_name, len(header) AS column_count,
       CASE sign(column_count - 30) WHEN -1 THEN 'missing' WHEN 0 THEN 'ok' ELSE 'too_many' END
           AS width_status,
       len([name FOR name IN expected IF list_contains(header, name)]) AS selected_count
FROM sheets
"""

HEADER_DRIFT_REPORT = f"""
WITH {_HEADER_CTES},
cleaned AS (SELECT *, {CLEAN_HEADER} AS clean FROM sheets),
placed AS (
    SELECT *, [list_position(clean, e) FOR e IN expected IF list_contains(clean, e)] AS places FROM cleaned
)
SELECT file_name, sheet_name,
       [e FOR e IN expected IF NOT list_contains(clean, e)] AS missing_names,
       [e FOR e IN expected IF len([c FOR c IN clean IF c = e]) > 1] AS repeated_names,
       [c FOR c IN clean IF NOT list_contains(expected, c)] AS extra_names,
       len([c FOR c IN clean IF c IS NULL]) AS unnamed_count,
       places <> list_sort(places) AS reordered
FROM placed
"""

HEADER_LAYOUT_CENSUS = f"""
WITH {_HEADER_CTES},
titles AS (SELECT file_name, sheet_name, cells[1][:7] AS item FROM sheet_rows WHERE row_idx = 0)
SELECT header, len(header) AS column_count, count(*) AS sheet_count, count(DISTINCT file_name) AS file_count,
       count(DISTINCT item) AS item_count, min(file_name) AS first_file
FROM headers LEFT JOIN titles USING (file_name, sheet_name)
GROUP BY header
"""

# DuckDB's edit distance counts bytes, so replace each non-ASCII character with a single-byte placeholder first.
HEADER_NAME_SUGGESTIONS = f"""
WITH {_HEADER_CTES},
unknown AS (
    SELECT header_name, count(*) AS sheet_count
    FROM (SELECT DISTINCT file_name, sheet_name, unnest(header) AS header_name FROM headers)
    WHERE NOT list_contains({EXPECTED_NAMES}, header_name)
    GROUP BY header_name
),
scored AS (
    SELECT *, [levenshtein(lower(regexp_replace(header_name, '[^[:ascii:]]', '?', 'g')), lower(e))
               FOR e IN {EXPECTED_NAMES}] AS distances
    FROM unknown
),
nearest AS (SELECT *, CASE WHEN list_min(distances) <= 2 THEN list_min(distances) END AS distance FROM scored)
SELECT header_name, sheet_count, 'Column' || list_position(distances, distance) AS suggestion, distance
FROM nearest
"""
