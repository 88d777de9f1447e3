"""DuckDB SQL for the expected contents of the published workbooks when read back."""

from reportflow.plans.headers_sql import EXPECTED_NAMES
from reportflow.plans.sheets_sql import SHEET_BODIES
from reportflow.plans.spreads_sql import RETURNS_SPREADS_REPORT
from reportflow.plans.stocks_sql import CLOSING_PRICES

EXPORT_PRICE_WORKBOOKS = f"""
WITH {CLOSING_PRICES}
SELECT symbol, 2 + row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS row_idx, trade_date, price
FROM closes
"""

PUBLISH_RETURNS_WORKBOOKS = f"""
SELECT month_start, 2 + row_number() OVER (PARTITION BY month_start ORDER BY symbol) AS row_idx,
       symbol, monthly_return, spread
FROM ({RETURNS_SPREADS_REPORT})
"""

WORKBOOK_PUBLISH = f"""
WITH {SHEET_BODIES},
source AS (FROM sheet_rows WHERE sheet_name = 'Data'),
files AS (SELECT DISTINCT file_name FROM source),
taken AS (FROM kept_rows WHERE sheet_name = 'Data'),
placed (file_name, sheet_name, row_idx, texts) AS (
    SELECT file_name, 'Sheet1', 0, cells[:1] FROM source WHERE row_idx = 0
    UNION ALL SELECT file_name, 'Sheet1', 2, {EXPECTED_NAMES} FROM files
    UNION ALL
    SELECT file_name, 'Sheet1', 2 + row_number() OVER (PARTITION BY file_name ORDER BY row_idx),
           [cells[list_position(header, name)] FOR name IN {EXPECTED_NAMES}]
    FROM taken
    UNION ALL SELECT file_name, 'Sheet2', 0, cells FROM source WHERE row_idx = 1
    UNION ALL SELECT file_name, 'Sheet3', 0, ['row_count'] FROM files
    UNION ALL
    SELECT file_name, 'Sheet3', 1, [count(row_idx)::VARCHAR]
    FROM files LEFT JOIN taken USING (file_name) GROUP BY file_name
),
measured AS (
    SELECT *, list_max([i FOR i IN generate_series(1, len(texts)) IF texts[i] <> '']) AS width FROM placed
)
SELECT file_name, sheet_name, row_idx, [nullif(text, '') FOR text IN texts[:width]] AS cells
FROM measured
WHERE width IS NOT NULL
"""
