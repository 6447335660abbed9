"""Expected results of the basket jobs, stated as SQL (DuckDB dialect).

Written independently of the Spark code: copies are removed with a
row-number window, fields come from the same CSV field pattern under RE2, and
items are unnested with their subscripts. Tests compare each job with its
constant on small tables.
"""

from __future__ import annotations

# Unique lines, their raw CSV fields, well-quoted non-empty lines as baskets,
# and one row per non-empty field.
BASKET_CTES = r"""
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS rn FROM basket_lines)
  WHERE rn = 1
),
parsed AS (
  SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS raw FROM lines
),
baskets AS (
  SELECT line_id, store_id, business_date, source_file, line_no, received_at,
         list_transform(raw, lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS vals
  FROM parsed WHERE line <> '' AND array_to_string(raw, ',') = line
),
baskets2 AS (
  SELECT *, list_filter(vals, lambda x: x <> '') AS items FROM baskets
),
fields AS (
  SELECT line_id, store_id, business_date, received_at, unnest(vals) AS item, unnest(generate_series(1, len(vals))) AS pos
  FROM baskets
),
occ AS (SELECT * FROM fields WHERE item <> ''),
occ4 AS (SELECT * FROM occ WHERE pos <= 4),
sets AS (SELECT DISTINCT line_id, item FROM occ)
"""

BASKET_PARSE_SQL = (
    BASKET_CTES
    + "SELECT line_id, store_id, business_date, items, CAST(len(items) AS INTEGER) AS n_items FROM baskets2"
)

BASKET_LINE_QUARANTINE_SQL = (
    BASKET_CTES
    + "SELECT line_id, source_file, line_no, line FROM parsed WHERE array_to_string(raw, ',') <> line"
)

BASKET_ITEMS_UNPIVOT_SQL = BASKET_CTES + "SELECT line_id, CAST(pos AS INTEGER) AS pos, item FROM occ"

DISTINCT_ITEMS_SQL = BASKET_CTES + "SELECT DISTINCT item FROM occ"

DISTINCT_ITEM_COUNT_SQL = BASKET_CTES + "SELECT count(DISTINCT item) AS item_count FROM occ"

ITEM_FREQUENCIES_SQL = (
    BASKET_CTES + "SELECT item, count(*) AS occurrences, count(DISTINCT line_id) AS baskets FROM occ GROUP BY item"
)

TOP_ITEMS_SQL = (
    BASKET_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY frequency DESC, item) AS INTEGER) AS rank, item, frequency
FROM (SELECT item, count(*) AS frequency FROM occ GROUP BY item)
ORDER BY frequency DESC, item LIMIT 5
"""
)

TOP_ITEMS_BY_BASKET_SQL = (
    BASKET_CTES
    + """
SELECT CAST(row_number() OVER (ORDER BY baskets DESC, item) AS INTEGER) AS rank, item, baskets
FROM (SELECT item, count(DISTINCT line_id) AS baskets FROM occ GROUP BY item)
ORDER BY baskets DESC, item LIMIT 5
"""
)

BASKET_SIZE_HISTOGRAM_SQL = (
    BASKET_CTES + "SELECT CAST(len(items) AS INTEGER) AS n_items, count(*) AS baskets FROM baskets2 GROUP BY 1"
)

TOP_ITEMS_PER_STORE_SQL = (
    BASKET_CTES
    + """
SELECT store_id, CAST(rank AS INTEGER) AS rank, item, occurrences FROM (
  SELECT store_id, item, occurrences,
         row_number() OVER (PARTITION BY store_id ORDER BY occurrences DESC, item) AS rank
  FROM (SELECT store_id, item, count(*) AS occurrences FROM occ GROUP BY store_id, item)
) WHERE rank <= 3
"""
)

STORE_DAILY_BASKET_COUNTS_SQL = (
    BASKET_CTES
    + """
SELECT b.store_id, b.business_date, count(*) AS baskets, CAST(sum(len(b.items)) AS BIGINT) AS items,
       coalesce(max(d.distinct_items), 0) AS distinct_items
FROM baskets2 b
LEFT JOIN (SELECT store_id, business_date, count(DISTINCT item) AS distinct_items FROM occ GROUP BY 1, 2) d
  ON d.store_id = b.store_id AND d.business_date = b.business_date
GROUP BY b.store_id, b.business_date
"""
)

ITEM_PAIR_COUNTS_SQL = (
    BASKET_CTES
    + """
SELECT a.item AS item_a, b.item AS item_b, count(*) AS baskets
FROM sets a JOIN sets b ON a.line_id = b.line_id AND a.item < b.item
GROUP BY 1, 2
"""
)

ITEM_SIMILARITY_SQL = (
    BASKET_CTES
    + """
, n AS (SELECT item, count(*) AS n FROM sets GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS both_
  FROM sets a JOIN sets b ON a.line_id = b.line_id AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT item_a, item_b, both_ AS both, both_ / (na.n + nb.n - both_) AS jaccard
FROM pairs JOIN n na ON na.item = item_a JOIN n nb ON nb.item = item_b
"""
)

ITEM_FIRST_SEEN_SQL = (
    BASKET_CTES
    + """
SELECT item, min(received_at) AS first_received_at,
       arg_min(line_id, (received_at, line_id)) AS line_id,
       arg_min(store_id, (received_at, line_id)) AS store_id
FROM occ GROUP BY item
"""
)

LATE_BASKET_FILES_SQL = """
SELECT source_file, store_id, business_date, count(DISTINCT line_id) AS lines,
       min(received_at) AS first_received_at,
       CAST(CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) - business_date AS INTEGER) AS late_days
FROM basket_lines
GROUP BY source_file, store_id, business_date
HAVING CAST(CAST(min(received_at) AT TIME ZONE 'UTC' AS DATE) - business_date AS INTEGER) >= 3
"""

BASKET_LOAD_PREVIEW_SQL = (
    BASKET_CTES
    + """
SELECT line_id, items, CAST(len(vals) AS INTEGER) AS n_fields FROM baskets2 ORDER BY line_id LIMIT 20
"""
)

PRODUCT_LIST_REPORT_SQL = BASKET_CTES + "SELECT DISTINCT item FROM occ4"

PRODUCT_COUNT_REPORT_SQL = BASKET_CTES + "SELECT count(DISTINCT item) AS item_count FROM occ4"

TOP_PRODUCTS_REPORT_SQL = (
    BASKET_CTES
    + "SELECT item, count(*) AS frequency FROM occ4 GROUP BY item ORDER BY frequency DESC, item LIMIT 5"
)

BASKET_CSV_ROUNDTRIP_SQL = BASKET_CTES + "SELECT line_id, business_date, items FROM baskets2"

BASKETS_TABLE_UPSERT_SQL = (
    BASKET_CTES
    + """
SELECT line_id, store_id, business_date, received_at, items, CAST(len(items) AS INTEGER) AS n_items FROM baskets2
"""
)

ARRIVALS_PER_HOUR_SQL = """
SELECT store_id, date_trunc('hour', received_at) AS window_start,
       count(DISTINCT line_id) AS lines, count(DISTINCT source_file) AS files
FROM basket_lines GROUP BY 1, 2
"""

# Frequent item sets grown one item at a time (recursive CTE): each set
# carries the ids of the baskets holding it, and an extension intersects
# them with the new item's ids. N counts all baskets; the bound is 1% of N.
_FREQUENT_SETS = """
, n AS (SELECT count(*) AS n, CAST(ceil(count(*) / 100.0) AS BIGINT) AS need FROM baskets2),
singles AS (
  SELECT item, list(line_id ORDER BY line_id) AS tids FROM sets GROUP BY item HAVING count(*) >= (SELECT need FROM n)
),
fs AS (
  SELECT [item] AS items, tids FROM singles
  UNION ALL
  SELECT list_append(f.items, s.item) AS items, list_intersect(f.tids, s.tids) AS tids
  FROM fs f JOIN singles s ON s.item > f.items[len(f.items)]
  WHERE len(list_intersect(f.tids, s.tids)) >= (SELECT need FROM n)
),
freq AS (SELECT items, CAST(len(tids) AS BIGINT) AS cnt FROM fs)
"""

FREQUENT_ITEMSETS_SQL = (
    "WITH RECURSIVE "
    + BASKET_CTES.strip()[len("WITH ") :]
    + _FREQUENT_SETS
    + """
SELECT items, CAST(len(items) AS INTEGER) AS size, cnt AS baskets, cnt / (SELECT n FROM n) AS support FROM freq
"""
)

ASSOCIATION_RULES_SQL = (
    "WITH RECURSIVE "
    + BASKET_CTES.strip()[len("WITH ") :]
    + _FREQUENT_SETS
    + """
, split AS (
  SELECT items, cnt, y, list_filter(items, lambda x: x <> y) AS antecedent
  FROM (SELECT items, cnt, unnest(items) AS y FROM freq WHERE len(items) >= 2)
)
SELECT s.antecedent, s.y AS consequent,
       s.cnt / (SELECT n FROM n) AS support,
       s.cnt / a.cnt AS confidence,
       s.cnt / a.cnt * (SELECT n FROM n) / c.cnt AS lift
FROM split s
JOIN freq a ON a.items = s.antecedent
JOIN freq c ON c.items = [s.y]
WHERE s.cnt / a.cnt >= 0.3
"""
)

ITEM_PAIR_LIFT_SQL = (
    BASKET_CTES
    + """
, n AS (SELECT item, count(*) AS n FROM sets GROUP BY item),
total AS (SELECT count(*) AS t FROM baskets2),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS both_
  FROM sets a JOIN sets b ON a.line_id = b.line_id AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= 20
)
SELECT item_a, item_b, both_ AS both, both_ * (SELECT t FROM total) / (na.n * nb.n) AS lift
FROM pairs JOIN n na ON na.item = item_a JOIN n nb ON nb.item = item_b
"""
)

STORE_DELIVERY_GAPS_SQL = """
WITH days AS (
  SELECT store_id, unnest(generate_series(min(business_date), (SELECT max(business_date) FROM basket_lines), INTERVAL 1 DAY))::DATE AS day
  FROM basket_lines GROUP BY store_id
),
missing AS (
  SELECT store_id, day, day - CAST(row_number() OVER (PARTITION BY store_id ORDER BY day) AS INTEGER) AS run
  FROM days WHERE NOT EXISTS (SELECT 1 FROM basket_lines b WHERE b.store_id = days.store_id AND b.business_date = days.day)
)
SELECT store_id, min(day) AS missing_from, max(day) AS missing_to, CAST(count(*) AS INTEGER) AS days
FROM missing GROUP BY store_id, run
"""

ITEM_MONTHLY_SHARES_SQL = (
    BASKET_CTES
    + """
, months AS (SELECT date_trunc('month', business_date)::DATE AS month, count(*) AS total FROM baskets GROUP BY 1),
held AS (
  SELECT item, date_trunc('month', business_date)::DATE AS month, count(DISTINCT line_id) AS baskets FROM occ GROUP BY 1, 2
),
cells AS (
  SELECT item, m.month, total FROM (SELECT item, min(month) AS first FROM held GROUP BY item) f JOIN months m ON m.month >= f.first
),
shares AS (
  SELECT item, month, coalesce(baskets, 0) AS baskets, coalesce(baskets, 0) / total AS share FROM cells LEFT JOIN held USING (item, month)
)
SELECT *, lag(share) OVER (PARTITION BY item ORDER BY month) AS previous_share FROM shares
"""
)
