-- Ranges of days a year that a listing can be booked, both ends included.
SELECT bucket_id, concat(min_days, '-', max_days) AS bucket_label, min_days, max_days
FROM VALUES (1, 0L, 60L), (2, 61L, 180L), (3, 181L, 300L), (4, 301L, 365L) AS (bucket_id, min_days, max_days);
