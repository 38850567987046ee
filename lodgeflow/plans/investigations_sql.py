"""Reference SQL (DuckDB dialect) for dropped lines, price outliers and host names."""

from lodgeflow.plans.listings_sql import CLEAN_CTE, LATEST_CTE, _number

DROPPED_LINES_SQL = f"""
WITH {LATEST_CTE},
judged AS (
  SELECT *, {_number('price')} AS amount, min(src_line) OVER (PARTITION BY id) < src_line AS again FROM latest
)
SELECT src_line, id, name, price,
       CASE WHEN again THEN 'repeated_id' WHEN coalesce(trim(price), '') = '' THEN 'missing_price'
            WHEN amount IS NULL THEN 'unreadable_price' ELSE 'price_not_positive' END AS reason
FROM judged WHERE again OR amount IS NULL OR amount <= 0"""

PRICE_OUTLIERS_SQL = f"""
WITH {CLEAN_CTE},
beside AS (
  SELECT id, name, coalesce(neighbourhood_group, 'UNKNOWN') AS neighbourhood_group,
         coalesce(room_type, 'UNKNOWN') AS room_type, price, price_winsor,
         median(price) OVER (PARTITION BY coalesce(neighbourhood_group, 'UNKNOWN'), coalesce(room_type, 'UNKNOWN')) AS peer_median
  FROM clean
)
SELECT id, name, neighbourhood_group, room_type, price, CASE WHEN price < price_winsor THEN 'low' ELSE 'high' END AS side,
       peer_median, price / peer_median AS ratio
FROM beside WHERE price <> price_winsor"""

HOST_NAMES_SQL = """
SELECT snapshot_date, host_id, host_name, count(DISTINCT id) AS listings,
       count(*) OVER (PARTITION BY snapshot_date, host_id) AS names
FROM listings_raw WHERE host_id IS NOT NULL GROUP BY snapshot_date, host_id, host_name"""
