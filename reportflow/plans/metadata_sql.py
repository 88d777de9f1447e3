"""DuckDB SQL equivalents of the metadata jobs that do not require parsing workbooks."""

from reportflow.plans.files_sql import CURRENT_FILES

LATEST_REQUESTS = """
SELECT folder, file_name, field_name, field_value, sent_at, update_id
FROM metadata_updates
QUALIFY row_number() OVER (
    PARTITION BY folder, file_name, field_name ORDER BY sent_at DESC, update_id DESC
) = 1
"""

FILE_METADATA_UPDATE = f"""
WITH {CURRENT_FILES},
uploaded AS (
    SELECT folder, file_name, upload_id,
           unnest(map_keys(meta_fields)) AS field_name, unnest(map_values(meta_fields)) AS field_value
    FROM files
),
requested AS (FROM ({LATEST_REQUESTS}) SEMI JOIN files USING (folder, file_name))
SELECT folder, file_name, field_name,
       CASE WHEN update_id IS NULL THEN uploaded.field_value ELSE requested.field_value END AS field_value,
       CASE WHEN update_id IS NULL THEN 'kept' WHEN upload_id IS NULL THEN 'added' ELSE 'replaced' END
           AS outcome
FROM uploaded FULL JOIN requested USING (folder, file_name, field_name)
"""

METADATA_UPDATE_FAILURES = """
SELECT folder, file_name, count(DISTINCT update_id) AS requests, max(sent_at) AS last_sent_at,
       (SELECT min(f.folder) FROM library_files f WHERE f.file_name = u.file_name) AS found_in
FROM metadata_updates u ANTI JOIN library_files USING (folder, file_name)
GROUP BY folder, file_name
"""

METADATA_FIELD_HISTORY = """
WITH changes AS (
    SELECT * FROM (SELECT DISTINCT * FROM metadata_updates)
    WINDOW field AS (PARTITION BY folder, file_name, field_name ORDER BY sent_at, update_id)
    QUALIFY row_number() OVER field = 1 OR field_value IS DISTINCT FROM lag(field_value) OVER field
)
SELECT folder, file_name, field_name, row_number() OVER field AS version, update_id, field_value,
       sent_at AS valid_from, lead(sent_at) OVER field AS valid_to
FROM changes
WINDOW field AS (PARTITION BY folder, file_name, field_name ORDER BY sent_at, update_id)
"""
