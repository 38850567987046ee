-- Title flags beside every row of the fact, so that both repeat a listing equally often.
SELECT listing_id, titles.* EXCEPT (id, name)
FROM core.fact_listings LEFT JOIN staging.listing_text_features AS titles ON listing_id = titles.id;
