-- Whether each clean listing had a guest review in the year before the newest review of all.
CREATE OR REPLACE TEMPORARY VIEW listing_activity AS
WITH newest AS (SELECT max(last_review) AS day FROM staging_listings)
SELECT room_type, price, coalesce(last_review > day - INTERVAL 365 DAYS, false) AS active
FROM staging_listings CROSS JOIN newest;
