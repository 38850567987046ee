WITH medians AS (
  SELECT ng_id, bucket_label, median(availability_365) AS median_availability FROM core.fact_listings_enriched GROUP BY ALL)
SELECT neighbourhood_group, bucket_label, median_availability FROM medians NATURAL JOIN core.dim_neighbourhood_group;
