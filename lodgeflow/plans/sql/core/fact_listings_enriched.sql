-- Availability outside every range leaves the bucket empty.
SELECT listings.*, buckets.bucket_id, buckets.bucket_label
FROM core.fact_listings AS listings LEFT JOIN core.dim_availability_bucket AS buckets
  ON listings.availability_365 BETWEEN buckets.min_days AND buckets.max_days;
