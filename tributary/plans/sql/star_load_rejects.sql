-- Every raw star-schema row the load rejects, with the first rule it breaks in column order.
SELECT * FROM (
  SELECT 'lineorder' AS table_name, CAST(lo_orderkey AS BIGINT) AS row_key, CAST(lo_linenumber AS INTEGER) AS line_number,
  CASE
    WHEN lo_orderkey IS NULL THEN 'null:lo_orderkey'
    WHEN lo_linenumber IS NULL THEN 'null:lo_linenumber'
    WHEN lo_custkey IS NULL THEN 'null:lo_custkey'
    WHEN lo_partkey IS NULL THEN 'null:lo_partkey'
    WHEN lo_suppkey IS NULL THEN 'null:lo_suppkey'
    WHEN lo_orderdate IS NULL THEN 'null:lo_orderdate'
    WHEN lo_orderpriority IS NULL THEN 'null:lo_orderpriority'
    WHEN length(lo_orderpriority) > 15 THEN 'too_long:lo_orderpriority'
    WHEN lo_shippriority IS NULL THEN 'null:lo_shippriority'
    WHEN length(lo_shippriority) > 1 THEN 'too_long:lo_shippriority'
    WHEN lo_quantity IS NULL THEN 'null:lo_quantity'
    WHEN lo_extendedprice IS NULL THEN 'null:lo_extendedprice'
    WHEN lo_ordertotalprice IS NULL THEN 'null:lo_ordertotalprice'
    WHEN lo_discount IS NULL THEN 'null:lo_discount'
    WHEN lo_revenue IS NULL THEN 'null:lo_revenue'
    WHEN lo_supplycost IS NULL THEN 'null:lo_supplycost'
    WHEN lo_tax IS NULL THEN 'null:lo_tax'
    WHEN lo_commitdate IS NULL THEN 'null:lo_commitdate'
    WHEN lo_shipmode IS NULL THEN 'null:lo_shipmode'
    WHEN length(lo_shipmode) > 10 THEN 'too_long:lo_shipmode'
  END AS reason
  FROM lineorder
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'dwdate' AS table_name, CAST(d_datekey AS BIGINT) AS row_key, CAST(NULL AS INTEGER) AS line_number,
  CASE
    WHEN d_datekey IS NULL THEN 'null:d_datekey'
    WHEN d_date IS NULL THEN 'null:d_date'
    WHEN length(d_date) > 19 THEN 'too_long:d_date'
    WHEN d_dayofweek IS NULL THEN 'null:d_dayofweek'
    WHEN length(d_dayofweek) > 10 THEN 'too_long:d_dayofweek'
    WHEN d_month IS NULL THEN 'null:d_month'
    WHEN length(d_month) > 10 THEN 'too_long:d_month'
    WHEN d_year IS NULL THEN 'null:d_year'
    WHEN d_yearmonthnum IS NULL THEN 'null:d_yearmonthnum'
    WHEN d_yearmonth IS NULL THEN 'null:d_yearmonth'
    WHEN length(d_yearmonth) > 8 THEN 'too_long:d_yearmonth'
    WHEN d_daynuminweek IS NULL THEN 'null:d_daynuminweek'
    WHEN d_daynuminmonth IS NULL THEN 'null:d_daynuminmonth'
    WHEN d_daynuminyear IS NULL THEN 'null:d_daynuminyear'
    WHEN d_monthnuminyear IS NULL THEN 'null:d_monthnuminyear'
    WHEN d_weeknuminyear IS NULL THEN 'null:d_weeknuminyear'
    WHEN d_sellingseason IS NULL THEN 'null:d_sellingseason'
    WHEN length(d_sellingseason) > 13 THEN 'too_long:d_sellingseason'
    WHEN d_lastdayinweekfl IS NULL THEN 'null:d_lastdayinweekfl'
    WHEN length(d_lastdayinweekfl) > 1 THEN 'too_long:d_lastdayinweekfl'
    WHEN d_lastdayinmonthfl IS NULL THEN 'null:d_lastdayinmonthfl'
    WHEN length(d_lastdayinmonthfl) > 1 THEN 'too_long:d_lastdayinmonthfl'
    WHEN d_holidayfl IS NULL THEN 'null:d_holidayfl'
    WHEN length(d_holidayfl) > 1 THEN 'too_long:d_holidayfl'
    WHEN d_weekdayfl IS NULL THEN 'null:d_weekdayfl'
    WHEN length(d_weekdayfl) > 1 THEN 'too_long:d_weekdayfl'
  END AS reason
  FROM dwdate
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'ssb_customer' AS table_name, CAST(c_custkey AS BIGINT) AS row_key, CAST(NULL AS INTEGER) AS line_number,
  CASE
    WHEN c_custkey IS NULL THEN 'null:c_custkey'
    WHEN c_name IS NULL THEN 'null:c_name'
    WHEN length(c_name) > 25 THEN 'too_long:c_name'
    WHEN c_address IS NULL THEN 'null:c_address'
    WHEN length(c_address) > 25 THEN 'too_long:c_address'
    WHEN c_city IS NULL THEN 'null:c_city'
    WHEN length(c_city) > 10 THEN 'too_long:c_city'
    WHEN c_nation IS NULL THEN 'null:c_nation'
    WHEN length(c_nation) > 15 THEN 'too_long:c_nation'
    WHEN c_region IS NULL THEN 'null:c_region'
    WHEN length(c_region) > 12 THEN 'too_long:c_region'
    WHEN c_phone IS NULL THEN 'null:c_phone'
    WHEN length(c_phone) > 15 THEN 'too_long:c_phone'
    WHEN c_mktsegment IS NULL THEN 'null:c_mktsegment'
    WHEN length(c_mktsegment) > 10 THEN 'too_long:c_mktsegment'
  END AS reason
  FROM ssb_customer
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'ssb_supplier' AS table_name, CAST(s_suppkey AS BIGINT) AS row_key, CAST(NULL AS INTEGER) AS line_number,
  CASE
    WHEN s_suppkey IS NULL THEN 'null:s_suppkey'
    WHEN s_name IS NULL THEN 'null:s_name'
    WHEN length(s_name) > 25 THEN 'too_long:s_name'
    WHEN s_address IS NULL THEN 'null:s_address'
    WHEN length(s_address) > 25 THEN 'too_long:s_address'
    WHEN s_city IS NULL THEN 'null:s_city'
    WHEN length(s_city) > 10 THEN 'too_long:s_city'
    WHEN s_nation IS NULL THEN 'null:s_nation'
    WHEN length(s_nation) > 15 THEN 'too_long:s_nation'
    WHEN s_region IS NULL THEN 'null:s_region'
    WHEN length(s_region) > 12 THEN 'too_long:s_region'
    WHEN s_phone IS NULL THEN 'null:s_phone'
    WHEN length(s_phone) > 15 THEN 'too_long:s_phone'
  END AS reason
  FROM ssb_supplier
) WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM (
  SELECT 'ssb_part' AS table_name, CAST(p_partkey AS BIGINT) AS row_key, CAST(NULL AS INTEGER) AS line_number,
  CASE
    WHEN p_partkey IS NULL THEN 'null:p_partkey'
    WHEN p_name IS NULL THEN 'null:p_name'
    WHEN length(p_name) > 22 THEN 'too_long:p_name'
    WHEN p_mfgr IS NULL THEN 'null:p_mfgr'
    WHEN length(p_mfgr) > 6 THEN 'too_long:p_mfgr'
    WHEN p_category IS NULL THEN 'null:p_category'
    WHEN length(p_category) > 7 THEN 'too_long:p_category'
    WHEN p_brand1 IS NULL THEN 'null:p_brand1'
    WHEN length(p_brand1) > 9 THEN 'too_long:p_brand1'
    WHEN p_color IS NULL THEN 'null:p_color'
    WHEN length(p_color) > 11 THEN 'too_long:p_color'
    WHEN p_type IS NULL THEN 'null:p_type'
    WHEN length(p_type) > 25 THEN 'too_long:p_type'
    WHEN p_size IS NULL THEN 'null:p_size'
    WHEN p_container IS NULL THEN 'null:p_container'
    WHEN length(p_container) > 10 THEN 'too_long:p_container'
  END AS reason
  FROM ssb_part
) WHERE reason IS NOT NULL
