"""DuckDB SQL equivalents of the item code jobs."""

from reportflow.plans.sheets_sql import QUANTITY_EXPRS, SHEET_BODIES


def _normalize_code_sql(code_expr: str) -> str:
    is_integer = f"regexp_full_match({code_expr}, ' *[+-]?[0-9]{{1,18}} *')"
    return f"CASE WHEN {is_integer} THEN try_cast({code_expr} AS BIGINT)::VARCHAR ELSE {code_expr} END"


_CODE_EXPR = "cells[list_position(header, 'Column1')]"

_LOOKUP_CTES = f"""{SHEET_BODIES},
entries AS (
    SELECT {_normalize_code_sql("item_code")} AS listed_code,
           first(item_name ORDER BY row_idx) AS listed_name,
           first({_normalize_code_sql("replaced_by")} ORDER BY row_idx) AS successor,
           count(DISTINCT [item_name]) AS names
    FROM code_mappings GROUP BY listed_code
),
lookups AS (
    SELECT *, {_CODE_EXPR} AS code, {QUANTITY_EXPRS},
           CASE WHEN listed_code IS NULL THEN 'unmatched'
                WHEN lower(listed_name) IN ('0', '0.0', 'false') THEN 'fallback' ELSE 'matched' END AS status,
           CASE WHEN status = 'matched' THEN listed_name ELSE code END AS item_name
    FROM data_rows LEFT JOIN entries ON listed_code = {_normalize_code_sql(_CODE_EXPR)}
)"""

ITEM_CODE_LOOKUP = f"""
WITH {_LOOKUP_CTES}
SELECT file_name, sheet_name, row_idx, code, item_name, status FROM lookups
"""

ITEM_QUANTITY_TOTALS = f"""
WITH {_LOOKUP_CTES}
SELECT item_name AS item, count(*) AS row_count, sum(quantity)::BIGINT AS total_quantity
FROM lookups GROUP BY item_name
"""

MAPPING_GAP_REPORT = f"""
WITH {_LOOKUP_CTES}
SELECT {_normalize_code_sql("code")} AS code,
       CASE status WHEN 'unmatched' THEN status WHEN 'fallback' THEN 'unfilled' ELSE 'conflict' END AS problem,
       count(*) AS row_count, count(DISTINCT file_name) AS file_count
FROM lookups
WHERE code IS NOT NULL AND (status <> 'matched' OR names > 1)
GROUP BY 1, 2
"""

RESOLVE_REPLACED_CODES = f"""
WITH RECURSIVE {_LOOKUP_CTES},
walks AS (
    SELECT code, count(*) AS row_count, [code] AS path, false AS loops
    FROM (SELECT {_normalize_code_sql(_CODE_EXPR)} AS code FROM bodies) WHERE code IS NOT NULL GROUP BY code
    UNION ALL
    SELECT code, row_count, list_append(path, successor), list_contains(path, successor)
    FROM walks JOIN entries ON listed_code = path[-1]
    WHERE successor IS NOT NULL AND NOT loops
)
SELECT code, row_count, CASE WHEN NOT loops THEN path[-1] END AS final_code,
       CASE WHEN NOT loops THEN len(path) - 1 END AS hops, loops
FROM walks
QUALIFY len(path) = max(len(path)) OVER (PARTITION BY code)
"""
