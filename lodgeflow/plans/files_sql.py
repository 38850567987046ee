"""Reference SQL (DuckDB dialect) for the landing-folder reports, over views ``raw_files``
and ``landing_manifest``."""

RAW_FILE_INVENTORY_SQL = r"""SELECT path, CAST(octet_length(content) AS BIGINT) AS bytes FROM raw_files
WHERE NOT starts_with(regexp_extract(path, '([^/]*)$', 1), '_')"""

MANIFEST_VERIFY_SQL = """SELECT m.entry_id, m.path,
  CASE WHEN f.path IS NULL THEN 'missing'
       WHEN octet_length(f.content) <> m.bytes THEN 'size_mismatch'
       WHEN sha256(f.content) <> lower(m.sha256) THEN 'digest_mismatch'
       ELSE 'ok' END AS status,
  CAST(octet_length(f.content) AS BIGINT) AS actual_bytes
FROM landing_manifest m LEFT JOIN raw_files f ON f.path = m.path"""
