"""Reference SQL (DuckDB dialect) for the movement reports, over a view ``listings_raw``."""

from lodgeflow.plans.listings_sql import _number

_TWO_NEWEST = """
dates AS (SELECT DISTINCT snapshot_date FROM listings_raw ORDER BY 1 DESC LIMIT 2),
p AS (SELECT * FROM listings_raw WHERE id IS NOT NULL AND snapshot_date = (SELECT min(snapshot_date) FROM dates)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line) = 1),
n AS (SELECT * FROM listings_raw WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM dates)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line) = 1)"""

PRICE_DRIFT_BY_NEIGHBOURHOOD_SQL = "WITH" + _TWO_NEWEST + f""",
moved AS (
  SELECT coalesce(n.neighbourhood, 'UNKNOWN') AS neighbourhood,
         ({_number('n.price')}) - ({_number('p.price')}) AS change,
         (({_number('n.price')}) - ({_number('p.price')})) / ({_number('p.price')}) AS relative
  FROM p JOIN n ON p.id = n.id
  WHERE ({_number('p.price')}) > 0 AND ({_number('n.price')}) > 0
)
SELECT neighbourhood, count(*) AS listings, CAST(median(change) AS DOUBLE) AS median_change,
       avg(relative) AS mean_pct_change
FROM moved GROUP BY 1 ORDER BY median_change DESC, neighbourhood"""

HOST_PORTFOLIO_CHANGES_SQL = "WITH" + _TWO_NEWEST + """,
pairs AS (SELECT p.host_id AS hp, n.host_id AS hn FROM p FULL OUTER JOIN n ON p.id = n.id),
sides AS (
  SELECT hp AS host_id, 1 AS prev, 0 AS new, CASE WHEN hp IS DISTINCT FROM hn THEN 1 ELSE 0 END AS lost, 0 AS gained
  FROM pairs
  UNION ALL
  SELECT hn, 0, 1, 0, CASE WHEN hp IS DISTINCT FROM hn THEN 1 ELSE 0 END FROM pairs
)
SELECT host_id, CAST(sum(prev) AS BIGINT) AS listings_prev, CAST(sum(new) AS BIGINT) AS listings_new,
       CAST(sum(gained) AS BIGINT) AS gained, CAST(sum(lost) AS BIGINT) AS lost
FROM sides WHERE host_id IS NOT NULL GROUP BY host_id HAVING sum(gained) > 0 OR sum(lost) > 0"""

AVAILABILITY_TREND_BY_DISTRICT_SQL = f"""WITH first AS (
  SELECT * FROM listings_raw QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY src_line) = 1
)
SELECT snapshot_date, coalesce(neighbourhood_group, 'UNKNOWN') AS neighbourhood_group, count(*) AS listings,
       CAST(median(availability_365) AS DOUBLE) AS median_availability
FROM first WHERE ({_number('price')}) > 0
GROUP BY 1, 2 ORDER BY 1, 2"""

LISTING_LIFECYCLE_SQL = """WITH first AS (
  SELECT * FROM listings_raw WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY src_line) = 1
), pos AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS p
  FROM (SELECT DISTINCT snapshot_date FROM listings_raw)
)
SELECT f.id, min(f.snapshot_date) AS first_seen, max(f.snapshot_date) AS last_seen, count(*) AS snapshots,
       CAST(max(pos.p) - min(pos.p) + 1 - count(*) AS BIGINT) AS missed_snapshots,
       arg_min_null(f.price, f.snapshot_date) AS entry_price, arg_max_null(f.price, f.snapshot_date) AS exit_price
FROM first f JOIN pos USING (snapshot_date)
GROUP BY f.id"""

NEIGHBOURHOOD_SUPPLY_CHURN_SQL = """WITH first AS (
  SELECT * FROM listings_raw WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY src_line) = 1
), pos AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) - 1 AS p
  FROM (SELECT DISTINCT snapshot_date FROM listings_raw)
), lines AS (
  SELECT f.id, pos.p, coalesce(f.neighbourhood, 'UNKNOWN') AS neighbourhood,
         lag(pos.p) OVER (PARTITION BY f.id ORDER BY pos.p) AS prev,
         lead(pos.p) OVER (PARTITION BY f.id ORDER BY pos.p) AS next
  FROM first f JOIN pos USING (snapshot_date)
), events AS (
  SELECT p, neighbourhood, 1 AS listings, CASE WHEN prev IS NULL THEN 1 ELSE 0 END AS entering,
         CASE WHEN prev < p - 1 THEN 1 ELSE 0 END AS "returning", 0 AS leaving
  FROM lines
  UNION ALL
  SELECT p + 1, neighbourhood, 0, 0, 0, 1 FROM lines
  WHERE p < (SELECT max(p) FROM pos) AND (next IS NULL OR next > p + 1)
)
SELECT pos.snapshot_date, e.neighbourhood, CAST(sum(listings) AS BIGINT) AS listings,
       CAST(sum(entering) AS BIGINT) AS entering, CAST(sum("returning") AS BIGINT) AS "returning",
       CAST(sum(leaving) AS BIGINT) AS leaving
FROM events e JOIN pos ON e.p = pos.p
GROUP BY 1, 2 ORDER BY 1, 2"""

HOST_CONCENTRATION_BY_DISTRICT_SQL = """WITH first AS (
  SELECT * FROM listings_raw WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY src_line) = 1
), sizes AS (
  SELECT snapshot_date, host_id, count(*) AS n FROM first WHERE host_id IS NOT NULL GROUP BY 1, 2
)
SELECT f.snapshot_date, coalesce(f.neighbourhood_group, 'UNKNOWN') AS neighbourhood_group,
       count(*) AS listings, count(*) FILTER (WHERE s.n >= 10) AS professional_listings,
       (count(*) FILTER (WHERE s.n >= 10)) / count(*) AS professional_share
FROM first f LEFT JOIN sizes s ON f.snapshot_date = s.snapshot_date AND f.host_id = s.host_id
GROUP BY 1, 2 ORDER BY 1, 2"""

REVIEW_ACTIVITY_BY_ROOM_TYPE_SQL = f"""WITH first AS (
  SELECT * FROM listings_raw QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY src_line) = 1
), priced AS (
  SELECT *, CASE WHEN regexp_matches(last_review, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                 THEN CAST(try_strptime(last_review, '%Y-%m-%d') AS DATE) END AS reviewed
  FROM first WHERE ({_number('price')}) > 0
)
SELECT snapshot_date, coalesce(room_type, 'UNKNOWN') AS room_type, count(*) AS listings,
       count(*) FILTER (WHERE reviewed BETWEEN snapshot_date - 90 AND snapshot_date) AS recently_reviewed,
       (count(*) FILTER (WHERE reviewed BETWEEN snapshot_date - 90 AND snapshot_date)) / count(*) AS recent_share
FROM priced GROUP BY 1, 2 ORDER BY 1, 2"""
