"""Reference SQL (DuckDB dialect) for the refresh jobs' row counts and the quality gates,
over a view ``listings_raw``."""

from lodgeflow.plans.listings_sql import CORE_CTE, _with

LISTINGS_ELT_REFRESH_SQL = _with(CORE_CTE, """
SELECT 'raw_listings' AS table_name, count(*) AS rows FROM latest
UNION ALL SELECT 'staging_listings', count(*) FROM clean
UNION ALL SELECT 'dim_neighbourhood_group', count(*) FROM dim_ng
UNION ALL SELECT 'dim_neighbourhood', count(*) FROM dim_n
UNION ALL SELECT 'dim_room_type', count(*) FROM dim_rt
UNION ALL SELECT 'dim_host', count(*) FROM dim_host
UNION ALL SELECT 'fact_listings', count(*) FROM fact
UNION ALL SELECT 'avg_price_by_area', count(*) FROM (SELECT DISTINCT ng_id, n_id FROM fact)
UNION ALL SELECT 'room_type_offer', count(DISTINCT rt_id) FROM fact
UNION ALL SELECT 'room_type_revenue_proxy', count(DISTINCT rt_id) FROM fact
UNION ALL SELECT 'top_hosts', least(20, count(*)) FROM dim_host WHERE host_id IS NOT NULL
UNION ALL SELECT 'availability_by_district', count(DISTINCT ng_id) FROM fact
UNION ALL SELECT 'reviews_monthly_by_ng', count(*) FROM monthly""")

LISTINGS_ENRICHMENT_REFRESH_SQL = _with(CORE_CTE, """
SELECT 'listing_text_features' AS table_name, count(*) AS rows FROM flags
UNION ALL SELECT 'dim_availability_bucket', 4
UNION ALL SELECT 'core_listing_text_features', count(*) FROM fact
UNION ALL SELECT 'fact_listings_enriched', count(*) FROM enriched
UNION ALL SELECT 'avg_price_by_area_room', count(*) FROM (SELECT DISTINCT ng_id, n_id, rt_id FROM fact)
UNION ALL SELECT 'availability_bucket_by_ng', count(*) FROM (SELECT DISTINCT ng_id, bucket_label FROM enriched)
UNION ALL SELECT 'corr_availability_reviews_by_ng', count(DISTINCT ng_id) FROM fact
UNION ALL SELECT 'price_vs_text_features', count(*) FROM (
  SELECT DISTINCT rt_id, has_wifi, has_pool, is_luxury FROM numbered JOIN flags USING (id))""")

CORE_QUALITY_GATE_SQL = _with(CORE_CTE, """, obs AS (
  SELECT 'staging_unique_id' AS "check", (SELECT count(*) FROM (SELECT id FROM clean GROUP BY id HAVING count(*) > 1)) AS observed, 0 AS kind
  UNION ALL SELECT 'staging_valid_price', (SELECT count(*) FROM clean WHERE price IS NULL OR price <= 0), 0
  UNION ALL SELECT 'non_empty_dim_host', (SELECT count(*) FROM dim_host), 1
  UNION ALL SELECT 'non_empty_dim_room_type', (SELECT count(*) FROM dim_rt), 1
  UNION ALL SELECT 'non_empty_dim_neighbourhood', (SELECT count(*) FROM dim_n), 1
  UNION ALL SELECT 'non_empty_dim_neighbourhood_group', (SELECT count(*) FROM dim_ng), 1
  UNION ALL SELECT 'non_empty_fact_listings', (SELECT count(*) FROM fact), 1
)
SELECT "check", CAST(observed AS BIGINT) AS observed, CASE WHEN kind = 0 THEN observed = 0 ELSE observed > 0 END AS passed
FROM obs""")

ENRICHMENT_QUALITY_GATE_SQL = _with(CORE_CTE, """, obs AS (
  SELECT 'non_empty_listing_text_features' AS "check", CAST((SELECT count(*) FROM flags) AS DOUBLE) AS observed
  UNION ALL SELECT 'non_empty_core_listing_text_features', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'non_empty_fact_listings_enriched', (SELECT count(*) FROM enriched)
  UNION ALL SELECT 'non_empty_avg_price_by_area_room', (SELECT count(*) FROM (SELECT DISTINCT ng_id, n_id, rt_id FROM fact))
  UNION ALL SELECT 'non_empty_availability_bucket_by_ng', (SELECT count(*) FROM (SELECT DISTINCT ng_id, bucket_label FROM enriched))
  UNION ALL SELECT 'non_empty_corr_availability_reviews_by_ng', (SELECT count(DISTINCT ng_id) FROM fact)
  UNION ALL SELECT 'non_empty_price_vs_text_features', (SELECT count(*) FROM (
    SELECT DISTINCT rt_id, has_wifi, has_pool, is_luxury FROM numbered JOIN flags USING (id)))
  UNION ALL SELECT 'min_price_winsor_positive', (SELECT min(price_winsor) FROM fact)
  UNION ALL SELECT 'wifi_plus_pool', (SELECT coalesce(sum(copies * (has_wifi::INT + has_pool::INT)), 0) FROM numbered JOIN flags USING (id))
)
SELECT "check", observed,
       CASE WHEN "check" = 'wifi_plus_pool' THEN true ELSE coalesce(observed > 0, false) END AS passed
FROM obs""")
