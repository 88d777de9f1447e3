"""DuckDB SQL equivalent of the sheet routing job."""

from reportflow.plans.headers_sql import EXPECTED_NAMES
from reportflow.plans.sheets_sql import CLEAN_HEADER

ROUTE_SHEETS_BY_LAYOUT = f"""
WITH layouts(place, layout, header_row, width, wanted) AS (
    VALUES (1, 'statement', 1, 30, {EXPECTED_NAMES} || ['Cost Centre']),
           (2, 'reviewed', 3, 30, {EXPECTED_NAMES} || ['Cost Centre']),
           (3, 'notes', 1, 2, ['Topic', 'Review Note'])
),
headers AS (SELECT file_name, sheet_name, row_idx AS header_row, cells AS header FROM sheet_rows),
tried AS (
    SELECT *, {CLEAN_HEADER} AS clean, len([w FOR w IN wanted IF list_contains(clean, w)]) AS found
    FROM headers JOIN layouts USING (header_row)
),
chosen AS (
    FROM tried WHERE found > 0
    QUALIFY row_number() OVER (PARTITION BY file_name, sheet_name ORDER BY found DESC, place) = 1
),
bodies AS (
    SELECT *, min(row_idx) FILTER (coalesce(list_count(cells), 0) = 0)
              OVER (PARTITION BY file_name, sheet_name) AS blank
    FROM sheet_rows JOIN chosen USING (file_name, sheet_name) WHERE row_idx > header_row
)
SELECT file_name, sheet_name, row_idx, layout,
       CASE WHEN len(header) < width THEN 'missing' WHEN len(header) = width THEN 'ok' ELSE 'too_many' END
           AS width_status,
       [cells[list_position(clean, w)] FOR w IN wanted] AS cells
FROM bodies WHERE blank IS NULL OR row_idx <= blank + 1
UNION ALL BY NAME
SELECT DISTINCT file_name, sheet_name FROM sheet_rows ANTI JOIN chosen USING (file_name, sheet_name)
"""
