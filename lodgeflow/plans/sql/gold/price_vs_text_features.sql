-- A listing that the fact repeats k times weighs k in each of its k rows.
WITH titles AS (
  SELECT listing_id, has_wifi, has_pool, is_luxury, count(*) AS weight
  FROM core.listing_text_features WHERE listing_id IS NOT NULL GROUP BY ALL),
prices AS (
  SELECT rt_id, has_wifi, has_pool, is_luxury, sum(price_winsor * weight) / sum(weight) AS avg_price
  FROM core.fact_listings JOIN titles USING (listing_id) GROUP BY ALL)
SELECT room_type, has_wifi, has_pool, is_luxury, avg_price FROM prices NATURAL JOIN core.dim_room_type;
