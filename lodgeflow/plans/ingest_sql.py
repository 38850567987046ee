"""Reference SQL (DuckDB dialect) for job names and replayed extraction statuses, over views
``extract_jobs`` and ``fetch_attempts``."""

_NAME = "coalesce(nullif(j.name, ''), 'job')"


def _slug(c: str) -> str:
    s = rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"
    s = rf"regexp_replace({s}, '[^\pL\pN_\-]', '-', 'g')"
    s = rf"regexp_replace({s}, '-{{2,}}', '-', 'g')"
    s = rf"lower(regexp_replace({s}, '^[\-_]+|[\-_]+$', '', 'g'))"
    return f"coalesce(nullif({s}, ''), 'source')"


RAW_DOCUMENT_NAMES_SQL = f"SELECT j.job_seq, {_slug(_NAME)} AS slug FROM extract_jobs j"

RAW_EXTRACT_RUN_SQL = f"""WITH att AS (
  SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts WHERE attempt BETWEEN 1 AND 3
), first_ok AS (
  SELECT job_seq, min(attempt) AS attempt FROM att WHERE status_code BETWEEN 200 AND 299 GROUP BY 1
), ok_row AS (
  SELECT a.job_seq, min(a.requested_at) AS requested_at FROM att a JOIN first_ok o
    ON a.job_seq = o.job_seq AND a.attempt = o.attempt AND a.status_code BETWEEN 200 AND 299 GROUP BY 1
), last AS (
  SELECT * FROM att QUALIFY row_number() OVER (PARTITION BY job_seq ORDER BY attempt DESC, status_code DESC NULLS LAST, error DESC NULLS LAST) = 1
), s AS (
  SELECT j.job_seq, {_NAME} AS name, j.type,
    CASE WHEN j.enabled = false THEN 'skipped'
         WHEN j.type IS NULL OR j.type NOT IN ('api', 'scrape') THEN 'error'
         WHEN j.type = 'api' AND j.endpoint IS NULL THEN 'error'
         WHEN j.type = 'scrape' AND j.url IS NULL THEN 'error'
         WHEN o.attempt IS NOT NULL THEN 'ok' ELSE 'error' END AS status,
    CASE WHEN j.type IS NULL OR j.type NOT IN ('api', 'scrape') THEN 'unknown job type: ' || coalesce(j.type, 'null')
         WHEN j.type = 'api' AND j.endpoint IS NULL THEN 'api job without endpoint'
         WHEN j.type = 'scrape' AND j.url IS NULL THEN 'scrape job without url' END AS config_error,
    o.attempt AS ok_attempt, r.requested_at AS ok_at,
    'failed after 3 attempts: ' || coalesce(l.error, 'HTTP ' || CAST(l.status_code AS VARCHAR), 'no response') AS failure
  FROM extract_jobs j LEFT JOIN first_ok o ON j.job_seq = o.job_seq LEFT JOIN ok_row r ON j.job_seq = r.job_seq
  LEFT JOIN last l ON j.job_seq = l.job_seq
)
SELECT job_seq, name, type, status,
  CAST(CASE WHEN status = 'skipped' OR config_error IS NOT NULL THEN 0 WHEN status = 'ok' THEN ok_attempt ELSE 3 END
       AS INTEGER) AS attempts,
  CASE WHEN status = 'ok' THEN {_slug('name')} || '_' || strftime(ok_at, '%Y%m%dT%H%M%SZ') || '.json' END AS file_name,
  CASE WHEN status = 'error' THEN coalesce(config_error, failure) END AS error
FROM s"""

FETCH_FAILURE_SUMMARY_SQL = f"""WITH a AS (
  SELECT DISTINCT ON (attempt_id) * FROM fetch_attempts
), k AS (
  SELECT job_seq,
    CASE WHEN status_code BETWEEN 200 AND 299 THEN 'ok' WHEN status_code = 429 THEN 'rate_limited'
         WHEN status_code BETWEEN 400 AND 499 THEN 'client_error' WHEN status_code >= 500 THEN 'server_error'
         WHEN status_code IS NULL THEN 'no_response' ELSE 'other' END AS kind
  FROM a
), per_job AS (
  SELECT job_seq, count(*) AS attempts, count(*) FILTER (WHERE kind = 'ok') AS ok,
    count(*) FILTER (WHERE kind = 'client_error') AS client_errors,
    count(*) FILTER (WHERE kind = 'rate_limited') AS rate_limited,
    count(*) FILTER (WHERE kind = 'server_error') AS server_errors,
    count(*) FILTER (WHERE kind = 'no_response') AS no_response
  FROM k GROUP BY job_seq
), named AS (
  SELECT p.*, coalesce({_slug(_NAME)}, 'unknown-job') AS source
  FROM per_job p LEFT JOIN extract_jobs j ON p.job_seq = j.job_seq
)
SELECT source, CAST(sum(attempts) AS BIGINT) AS attempts, CAST(sum(ok) AS BIGINT) AS ok,
  CAST(sum(client_errors) AS BIGINT) AS client_errors, CAST(sum(rate_limited) AS BIGINT) AS rate_limited,
  CAST(sum(server_errors) AS BIGINT) AS server_errors, CAST(sum(no_response) AS BIGINT) AS no_response,
  CAST(count(*) FILTER (WHERE ok = 0) AS BIGINT) AS jobs_never_ok
FROM named GROUP BY source ORDER BY jobs_never_ok DESC, source"""
