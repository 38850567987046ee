"""Reference SQL (DuckDB dialect) for the snapshot jobs, over a view ``listings_raw``."""

from lodgeflow.sources.csv import MISSING_TOKENS

LISTING_SNAPSHOT_WRITE_SQL = """SELECT snapshot_date, count(*) AS rows FROM listings_raw GROUP BY 1 ORDER BY 1"""

_SIDES = """
dates AS (SELECT DISTINCT snapshot_date FROM listings_raw ORDER BY 1 DESC LIMIT 2),
p AS (SELECT * FROM listings_raw WHERE id IS NOT NULL AND snapshot_date = (SELECT min(snapshot_date) FROM dates)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line) = 1),
n AS (SELECT * FROM listings_raw WHERE id IS NOT NULL AND snapshot_date = (SELECT max(snapshot_date) FROM dates)
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_line) = 1)"""

_COMPARED = ["name", "host_id", "host_name", "neighbourhood_group", "neighbourhood", "room_type", "price",
             "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
             "calculated_host_listings_count", "availability_365"]

LISTING_SNAPSHOT_CHANGES_SQL = "WITH" + _SIDES + """
SELECT coalesce(p.id, n.id) AS id,
       CASE WHEN p.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       p.price AS prev_price, n.price AS new_price
FROM p FULL OUTER JOIN n ON p.id = n.id
WHERE p.id IS NULL OR n.id IS NULL OR NOT (""" + " AND ".join(
    f"p.{c} IS NOT DISTINCT FROM n.{c}" for c in _COMPARED) + ")"

LISTING_LATEST_STATE_SQL = """WITH f AS (
  SELECT * FROM listings_raw WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date, id ORDER BY src_line) = 1
), last AS (
  SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_date DESC) = 1
), agg AS (
  SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen, count(*) AS snapshots
  FROM f GROUP BY id
)
SELECT agg.id, first_seen, last_seen, snapshots, last.name, last.host_id, last.price, last.availability_365
FROM agg JOIN last USING (id)"""

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_STRING_COLS = ["name", "host_name", "neighbourhood_group", "neighbourhood", "room_type", "price",
                "minimum_nights", "last_review"]


def _cleaned(c: str) -> str:
    if c in _STRING_COLS:
        return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"
    if c == "reviews_per_month":
        return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
    return c


LISTINGS_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(_cleaned(c) for c in [
    "snapshot_date", "src_line", "id", "name", "host_id", "host_name", "neighbourhood_group", "neighbourhood",
    "room_type", "price", "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
    "calculated_host_listings_count", "availability_365"]) + \
    " FROM listings_raw WHERE snapshot_date = (SELECT max(snapshot_date) FROM listings_raw)"
