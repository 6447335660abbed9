"""Expected results of the listing jobs, stated as SQL (DuckDB dialect)."""

from __future__ import annotations

# One row per listing: copies of a listing are identical rows.
LISTING_CTES = """
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at) AS rn FROM listings)
  WHERE rn = 1
)
"""

LISTINGS_INGEST_SQL = LISTING_CTES + "SELECT * FROM l"

LISTINGS_LOAD_PREVIEW_SQL = LISTING_CTES + "SELECT * FROM l ORDER BY listing_id LIMIT 20"

SEGMENT_FILTER_SQL = (
    LISTING_CTES
    + """
SELECT listing_id, price, review_scores_value, bathrooms, bedrooms FROM l
WHERE price > 5000 AND review_scores_value = 10
"""
)

BEST_VALUE_CAPACITY_NULLS_FIRST_SQL = (
    LISTING_CTES
    + """
SELECT listing_id, price, CAST(accommodates AS VARCHAR) AS accommodates FROM l
ORDER BY price ASC NULLS FIRST, review_scores_rating DESC NULLS LAST, listing_id LIMIT 1
"""
)

BEST_VALUE_CAPACITY_REPORT_SQL = (
    LISTING_CTES
    + """
SELECT listing_id, CAST(accommodates AS VARCHAR) AS accommodates FROM l WHERE price IS NOT NULL
ORDER BY price ASC, review_scores_rating DESC NULLS LAST, listing_id LIMIT 1
"""
)

BEST_VALUE_PER_NEIGHBOURHOOD_SQL = (
    LISTING_CTES
    + """
SELECT neighbourhood, listing_id, price, review_scores_rating, accommodates FROM (
  SELECT *, row_number() OVER (PARTITION BY neighbourhood
                               ORDER BY price, review_scores_rating DESC NULLS LAST, listing_id) AS r
  FROM l WHERE price IS NOT NULL
) WHERE r = 1
"""
)

PRICE_STATS_BY_ROOM_TYPE_SQL = (
    LISTING_CTES
    + """
SELECT room_type, count(*) AS listings, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, avg(accommodates) AS avg_accommodates, avg(bedrooms) AS avg_bedrooms
FROM l GROUP BY room_type
"""
)

MEDIAN_PRICE_BY_ROOM_TYPE_SQL = (
    LISTING_CTES
    + """
SELECT room_type, neighbourhood, count(price) AS priced, median(price) AS median_price
FROM l GROUP BY room_type, neighbourhood HAVING count(price) > 0
"""
)

PRICE_HISTOGRAM_SQL = (
    LISTING_CTES
    + """
SELECT CAST(floor(price / 100) * 100 AS DOUBLE) AS band_start, count(*) AS listings
FROM l WHERE price IS NOT NULL GROUP BY 1
"""
)

HOST_LISTING_COUNTS_SQL = (
    LISTING_CTES
    + """
SELECT host_id, count(*) AS listings, coalesce(sum(accommodates), 0) AS capacity,
       min(price) AS min_price, max(price) AS max_price
FROM l GROUP BY host_id
"""
)

AMENITY_FREQUENCIES_SQL = (
    LISTING_CTES
    + """
SELECT amenity, count(*) AS listings, avg(price) AS avg_price
FROM (SELECT listing_id, price, unnest(list_distinct(amenities)) AS amenity FROM l)
GROUP BY amenity
"""
)

PRICE_SUMMARY_REPORT_SQL = (
    LISTING_CTES + "SELECT min(price) AS min_price, max(price) AS max_price, count(*) AS row_count FROM l"
)

LUXURY_ROOM_AVERAGES_REPORT_SQL = (
    LISTING_CTES
    + """
SELECT avg(bathrooms) AS avg_bathrooms, avg(bedrooms) AS avg_bedrooms FROM l
WHERE price > 5000 AND review_scores_value = 10
"""
)
