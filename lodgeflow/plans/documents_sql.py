"""Reference SQL (DuckDB dialect) for document routing, over a view ``raw_documents``."""

DOCUMENT_ROUTES_SQL = r"""SELECT doc_id, file_name,
  CASE WHEN starts_with(regexp_replace(file_name, '\.json$', ''), 'httpbin_get_ip') THEN 'ip'
       WHEN starts_with(regexp_replace(file_name, '\.json$', ''), 'httpbin_get_headers') THEN 'headers'
       WHEN starts_with(regexp_replace(file_name, '\.json$', ''), 'python_org_home') THEN 'page'
       WHEN starts_with(regexp_replace(file_name, '\.json$', ''), 'httpbin_html') THEN 'page'
  END AS route
FROM raw_documents"""
