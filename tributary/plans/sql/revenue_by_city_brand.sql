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
ssb_part_loaded AS (
  SELECT * FROM ssb_part
  WHERE p_partkey IS NOT NULL
      AND p_name IS NOT NULL AND length(p_name) <= 22
      AND p_mfgr IS NOT NULL AND length(p_mfgr) <= 6
      AND p_category IS NOT NULL AND length(p_category) <= 7
      AND p_brand1 IS NOT NULL AND length(p_brand1) <= 9
      AND p_color IS NOT NULL AND length(p_color) <= 11
      AND p_type IS NOT NULL AND length(p_type) <= 25
      AND p_size IS NOT NULL
      AND p_container IS NOT NULL AND length(p_container) <= 10
),
ssb_supplier_loaded AS (
  SELECT * FROM ssb_supplier
  WHERE s_suppkey IS NOT NULL
      AND s_name IS NOT NULL AND length(s_name) <= 25
      AND s_address IS NOT NULL AND length(s_address) <= 25
      AND s_city IS NOT NULL AND length(s_city) <= 10
      AND s_nation IS NOT NULL AND length(s_nation) <= 15
      AND s_region IS NOT NULL AND length(s_region) <= 12
      AND s_phone IS NOT NULL AND length(s_phone) <= 15
)
SELECT d_month AS month, d_year AS year, s_region AS supplier_region,
       s_city AS supplier_city, p_brand1 AS brand,
       CAST(SUM(lo_revenue) AS BIGINT) AS revenue
FROM lineorder_loaded
JOIN dwdate_loaded ON lo_orderdate = d_datekey
JOIN ssb_part_loaded ON lo_partkey = p_partkey
JOIN ssb_supplier_loaded ON lo_suppkey = s_suppkey
GROUP BY d_month, d_year, s_region, s_city, p_brand1
