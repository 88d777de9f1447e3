"""DuckDB reference queries for the library file jobs."""

CURRENT_FILES = """
files AS (
    SELECT *, octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
    FROM library_files
    QUALIFY upload_id = max(upload_id) OVER (PARTITION BY folder, file_name)
)"""

FETCH_FILES_BY_NAME = f"""
WITH {CURRENT_FILES}
SELECT folder, file_name, upload_id IS NOT NULL AS found, upload_id, size_bytes, sha256
FROM (SELECT DISTINCT folder, file_name FROM metadata_updates) LEFT JOIN files USING (folder, file_name)
"""

FILE_STORE_UPSERT = f"""
WITH {CURRENT_FILES}
SELECT folder, file_name, upload_id, modified_at, size_bytes, sha256 FROM files
"""

STAGE_SOURCE_FILES = f"""
WITH {CURRENT_FILES}
SELECT file_name, size_bytes, sha256
FROM files
WHERE folder = 'SourceFilePath/SourceFolder' AND contains(file_name, 'Report') AND file_bytes IS NOT NULL
"""
