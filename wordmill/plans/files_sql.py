"""DuckDB SQL stating what the file-listing reports return (those that do
not need lossy UTF-8 decoding, which DuckDB lacks)."""

_NAME = "regexp_extract(path, '[^/]*$')"

CURRENT_FILE_VERSIONS_SQL = """
SELECT path, file_id, modified_at, size_bytes, byte_length, versions
FROM (SELECT *, count(*) OVER (PARTITION BY path) AS versions,
             row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS rn
      FROM (SELECT DISTINCT file_id, path, modified_at, size_bytes, octet_length(content) AS byte_length
            FROM text_files))
WHERE rn = 1
"""

FILE_VALIDATION_SQL = f"""
SELECT file_id, path, byte_length, reason IS NULL AS is_valid, reason FROM (
SELECT DISTINCT file_id, path, octet_length(content) AS byte_length,
       CASE WHEN content IS NULL THEN 'unreadable'
            WHEN starts_with({_NAME}, '.') OR starts_with({_NAME}, '_') THEN 'hidden'
            WHEN octet_length(content) = 0 THEN 'empty'
            WHEN size_bytes IS NOT NULL AND size_bytes <> octet_length(content) THEN 'size_mismatch'
            WHEN try(decode(content)) IS NULL THEN 'invalid_utf8' END AS reason
FROM text_files)
"""

BACKUP_COVERAGE_SQL = f"""
WITH versions AS (SELECT DISTINCT path, file_id, modified_at, content FROM text_files
                  WHERE NOT starts_with({_NAME}, '.') AND NOT starts_with({_NAME}, '_')),
     backup AS (SELECT path, content FROM (SELECT DISTINCT path, file_id, modified_at, content FROM backup_files)
                QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1),
     held AS (SELECT v.path, v.file_id, v.modified_at, min(b.path) AS backup_path
              FROM versions v JOIN backup b ON v.content = b.content GROUP BY v.path, v.file_id, v.modified_at
              QUALIFY row_number() OVER (PARTITION BY v.path ORDER BY v.modified_at DESC, v.file_id DESC) = 1),
     now AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) = 1)
SELECT now.path, now.file_id,
       CASE WHEN now.content IS NULL THEN 'unreadable' WHEN held.file_id = now.file_id THEN 'backed_up'
            WHEN held.file_id IS NOT NULL THEN 'outdated' ELSE 'missing' END AS status,
       CASE WHEN now.content IS NOT NULL THEN held.file_id END AS held_file_id,
       CASE WHEN now.content IS NOT NULL THEN held.backup_path END AS backup_path
FROM now LEFT JOIN held USING (path)
"""
