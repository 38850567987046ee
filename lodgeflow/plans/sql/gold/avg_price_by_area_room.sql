-- Prices are averaged by key; only the averages then meet their labels.
WITH prices AS (SELECT ng_id, n_id, rt_id, avg(price_winsor) AS avg_price FROM core.fact_listings GROUP BY ALL)
SELECT neighbourhood_group, neighbourhood, room_type, avg_price
FROM prices NATURAL JOIN core.dim_neighbourhood_group NATURAL JOIN core.dim_neighbourhood NATURAL JOIN core.dim_room_type;
