"""Reference SQL (DuckDB dialect) for the final results of the streams, over views
``listings_raw`` and ``fetch_attempts``."""

from lodgeflow.plans.listings_sql import _number

SNAPSHOT_METRICS_STREAM_SQL = f"""WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date, id ORDER BY src_line) AS rn FROM listings_raw
)
SELECT snapshot_date, count(*) AS raw_rows,
       count(*) - count(DISTINCT id) - max(CASE WHEN id IS NULL THEN 1 ELSE 0 END) AS removed_duplicates,
       count(*) FILTER (WHERE rn = 1 AND coalesce({_number('price')} > 0, false)) AS rows_kept
FROM ranked GROUP BY snapshot_date"""

FETCH_STATUS_STREAM_SQL = """WITH a AS (SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts),
last AS (
  SELECT * FROM a QUALIFY row_number() OVER (PARTITION BY job_seq ORDER BY attempt DESC, status_code DESC NULLS LAST) = 1
)
SELECT a.job_seq, count(*) AS attempts, CAST(max(last.attempt) AS INTEGER) AS last_attempt,
       CAST(max(last.status_code) AS INTEGER) AS last_status_code,
       bool_or(coalesce(a.status_code BETWEEN 200 AND 299, false)) AS succeeded,
       max(a.requested_at) AS last_requested_at
FROM a JOIN last ON a.job_seq = last.job_seq
GROUP BY a.job_seq"""
