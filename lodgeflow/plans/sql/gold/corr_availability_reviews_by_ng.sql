-- Null where a district has fewer than two complete pairs or one side never varies.
WITH pairs AS (
  SELECT ng_id, if(number_of_reviews IS NULL, NULL, availability_365) AS days,
         if(availability_365 IS NULL, NULL, number_of_reviews) AS reviews
  FROM core.fact_listings_enriched),
strength AS (
  SELECT ng_id, try_divide(covar_pop(days, reviews), stddev_pop(days) * stddev_pop(reviews)) AS corr_avail_reviews
  FROM pairs GROUP BY ng_id)
SELECT neighbourhood_group, corr_avail_reviews FROM strength NATURAL JOIN core.dim_neighbourhood_group;
