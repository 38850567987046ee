-- Supply and usual price by room type, for active and for silent listings.
SELECT room_type, active, count(*) AS listings, CAST(median(price) AS DOUBLE) AS usual_price
FROM listing_activity
GROUP BY room_type, active;
