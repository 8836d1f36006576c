-- Rows the warehouse load accepts: every column present, text within its declared length.
WITH lineorder_loaded AS (
  SELECT * FROM lineorder
  WHERE lo_orderkey IS NOT NULL
      AND lo_linenumber IS NOT NULL
      AND lo_custkey IS NOT NULL
      AND lo_partkey IS NOT NULL
      AND lo_suppkey IS NOT NULL
      AND lo_orderdate IS NOT NULL
      AND lo_orderpriority IS NOT NULL AND length(lo_orderpriority) <= 15
      AND lo_shippriority IS NOT NULL AND length(lo_shippriority) <= 1
      AND lo_quantity IS NOT NULL
      AND lo_extendedprice IS NOT NULL
      AND lo_ordertotalprice IS NOT NULL
      AND lo_discount IS NOT NULL
      AND lo_revenue IS NOT NULL
      AND lo_supplycost IS NOT NULL
      AND lo_tax IS NOT NULL
      AND lo_commitdate IS NOT NULL
      AND lo_shipmode IS NOT NULL AND length(lo_shipmode) <= 10
),
ssb_customer_loaded AS (
  SELECT * FROM ssb_customer
  WHERE c_custkey IS NOT NULL
      AND c_name IS NOT NULL AND length(c_name) <= 25
      AND c_address IS NOT NULL AND length(c_address) <= 25
      AND c_city IS NOT NULL AND length(c_city) <= 10
      AND c_nation IS NOT NULL AND length(c_nation) <= 15
      AND c_region IS NOT NULL AND length(c_region) <= 12
      AND c_phone IS NOT NULL AND length(c_phone) <= 15
      AND c_mktsegment IS NOT NULL AND length(c_mktsegment) <= 10
),
dwdate_loaded AS (
  SELECT * FROM dwdate
  WHERE d_datekey IS NOT NULL
      AND d_date IS NOT NULL AND length(d_date) <= 19
      AND d_dayofweek IS NOT NULL AND length(d_dayofweek) <= 10
      AND d_month IS NOT NULL AND length(d_month) <= 10
      AND d_year IS NOT NULL
      AND d_yearmonthnum IS NOT NULL
      AND d_yearmonth IS NOT NULL AND length(d_yearmonth) <= 8
      AND d_daynuminweek IS NOT NULL
      AND d_daynuminmonth IS NOT NULL
      AND d_daynuminyear IS NOT NULL
      AND d_monthnuminyear IS NOT NULL
      AND d_weeknuminyear IS NOT NULL
      AND d_sellingseason IS NOT NULL AND length(d_sellingseason) <= 13
      AND d_lastdayinweekfl IS NOT NULL AND length(d_lastdayinweekfl) <= 1
      AND d_lastdayinmonthfl IS NOT NULL AND length(d_lastdayinmonthfl) <= 1
      AND d_holidayfl IS NOT NULL AND length(d_holidayfl) <= 1
      AND d_weekdayfl IS NOT NULL AND length(d_weekdayfl) <= 1
),
sales AS (
  SELECT d_year AS year, c_region, c_nation, lo_revenue AS revenue, lo_revenue - lo_supplycost AS profit
  FROM lineorder_loaded
  JOIN dwdate_loaded ON lo_orderdate = d_datekey
  JOIN ssb_customer_loaded ON lo_custkey = c_custkey
),
report AS (
  SELECT year, 'nation' AS level, c_region AS region, c_nation AS nation, sum(revenue) AS revenue, sum(profit) AS profit FROM sales GROUP BY ALL
  UNION ALL SELECT year, 'region', c_region, NULL, sum(revenue), sum(profit) FROM sales GROUP BY year, c_region
  UNION ALL SELECT year, 'total', NULL, NULL, sum(revenue), sum(profit) FROM sales GROUP BY year
)
SELECT r.year, r.level, r.region AS customer_region, r.nation AS customer_nation, CAST(r.revenue AS BIGINT) AS revenue, CAST(r.profit AS BIGINT) AS profit,
       CAST(b.profit AS BIGINT) AS previous_profit
FROM report r LEFT JOIN report b ON b.year = r.year - 1 AND b.level = r.level
  AND b.region IS NOT DISTINCT FROM r.region AND b.nation IS NOT DISTINCT FROM r.nation
