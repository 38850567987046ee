"""Reference SQL (DuckDB dialect) for the reports over all dated copies."""

from lodgeflow.plans.listings_sql import _number

PRICED_CTE = f"""
priced AS (
  SELECT snapshot_date, coalesce(neighbourhood_group, 'UNKNOWN') AS neighbourhood_group,
         coalesce(neighbourhood, 'UNKNOWN') AS neighbourhood, coalesce(room_type, 'UNKNOWN') AS room_type,
         {_number('price')} AS price, {_number('minimum_nights')} AS nights, availability_365
  FROM (SELECT * FROM listings_raw QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY src_line) = 1)
  WHERE {_number('price')} > 0
)"""

MINIMUM_STAYS_SQL = f"""
WITH {PRICED_CTE}
SELECT snapshot_date, neighbourhood_group, count(*) AS listings, count(nights) AS with_minimum,
       median(nights) AS median_minimum_nights, avg(CAST(nights >= 30 AS INT)) AS share_30_plus
FROM priced GROUP BY ALL"""

SUPPLY_BY_DATE_SQL = f"""
WITH {PRICED_CTE},
clipped AS (
  SELECT *, least(greatest(price, quantile_cont(price, 0.01) OVER day), quantile_cont(price, 0.99) OVER day) AS kept_price
  FROM priced WINDOW day AS (PARTITION BY snapshot_date)
)
SELECT snapshot_date, neighbourhood_group, neighbourhood, room_type, count(*) AS listings, avg(kept_price) AS avg_price,
       avg(kept_price * (1 - coalesce(availability_365, 365) / 365.0)) AS avg_revenue_proxy,
       CAST(median(availability_365) AS DOUBLE) AS median_availability_365
FROM clipped GROUP BY ALL"""
