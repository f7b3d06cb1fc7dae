-- Feed rows of loaded weeks whose fact rows differ from them as a bag, process date aside.
WITH feeds AS (
    SELECT right(h_sw_short_week, 6) AS forecastperiod,
           h_v_payment_vendor_nbr AS payment_vendor_nbr,
           h_v_merch_vendor_nbr AS merch_vendor_nbr,
           h_v_vendor AS merch_vendor,
           h_w_week AS week,
           d_mph_merch_dept AS category,
           d_v_article_nbr AS sku,
           '0' || d_mph_upc AS upc,
           d_mlh_store_nbr AS storenumber,
           d_mph_model_number AS model_number,
           CAST(m_store_weeks AS DECIMAL(18,4)) AS store_weeks,
           CAST(m_str_oh_units_wkly AS DECIMAL(18,4)) AS str_oh_units_wkly,
           CAST(m_sales_units_before_returns AS DECIMAL(18,4)) AS sales_units_before_returns,
           CAST(m_return_units AS DECIMAL(18,4)) AS return_units,
           CAST(CAST(m_sales_amount_before_returns AS DECIMAL(18,4)) + CAST(m_return_amount AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS sales_amount,
           CAST(m_sales_amount_before_returns AS DECIMAL(18,4)) AS sales_amount_before_returns,
           CAST(m_return_amount AS DECIMAL(18,4)) AS return_amount,
           h_tt_time_calculations AS time_tag,
           h_w_week AS feed_week
    FROM pos_feed_ca
    UNION ALL BY NAME
    SELECT right(short_week, 6) AS forecastperiod,
           payment_vendor_nbr,
           merch_vendor_nbr,
           merch_vendor2 AS merch_vendor,
           week1 AS week,
           category_2 AS category,
           sku_nbr AS sku,
           '0' || upc_cd AS upc,
           d_store_nbr AS storenumber,
           model_number,
           CAST(store_weeks AS DECIMAL(18,4)) AS store_weeks,
           CAST(str_oh_units_wkly AS DECIMAL(18,4)) AS str_oh_units_wkly,
           CAST(sales_units_before_returns AS DECIMAL(18,4)) AS sales_units_before_returns,
           CAST(m_ty_return_units_sum AS DECIMAL(18,4)) AS return_units,
           CAST(CAST(sales__before_returns AS DECIMAL(18,4)) + CAST(m_ty_returns_sum AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS sales_amount,
           CAST(sales__before_returns AS DECIMAL(18,4)) AS sales_amount_before_returns,
           CAST(m_ty_returns_sum AS DECIMAL(18,4)) AS return_amount,
           time_calculations AS time_tag,
           week AS feed_week
    FROM pos_feed_us
),
tagged AS (
    SELECT *, CASE WHEN payment_vendor_nbr = 40070002 THEN 'us_di' ELSE 'us_dom' END AS feed,
           payment_vendor_nbr AS feed_vendor
    FROM (SELECT right(short_week, 6) AS forecastperiod,
           payment_vendor_nbr,
           merch_vendor_nbr,
           merch_vendor2 AS merch_vendor,
           week1 AS week,
           category_2 AS category,
           sku_nbr AS sku,
           '0' || upc_cd AS upc,
           d_store_nbr AS storenumber,
           model_number,
           CAST(store_weeks AS DECIMAL(18,4)) AS store_weeks,
           CAST(str_oh_units_wkly AS DECIMAL(18,4)) AS str_oh_units_wkly,
           CAST(sales_units_before_returns AS DECIMAL(18,4)) AS sales_units_before_returns,
           CAST(m_ty_return_units_sum AS DECIMAL(18,4)) AS return_units,
           CAST(CAST(sales__before_returns AS DECIMAL(18,4)) + CAST(m_ty_returns_sum AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS sales_amount,
           CAST(sales__before_returns AS DECIMAL(18,4)) AS sales_amount_before_returns,
           CAST(m_ty_returns_sum AS DECIMAL(18,4)) AS return_amount,
           time_calculations AS time_tag,
           week AS feed_week
    FROM pos_feed_us) us
    WHERE payment_vendor_nbr IN (40070002, 40070003)
    UNION ALL BY NAME
    SELECT *, 'ca' AS feed, CAST(30050001 AS BIGINT) AS feed_vendor FROM (SELECT right(h_sw_short_week, 6) AS forecastperiod,
           h_v_payment_vendor_nbr AS payment_vendor_nbr,
           h_v_merch_vendor_nbr AS merch_vendor_nbr,
           h_v_vendor AS merch_vendor,
           h_w_week AS week,
           d_mph_merch_dept AS category,
           d_v_article_nbr AS sku,
           '0' || d_mph_upc AS upc,
           d_mlh_store_nbr AS storenumber,
           d_mph_model_number AS model_number,
           CAST(m_store_weeks AS DECIMAL(18,4)) AS store_weeks,
           CAST(m_str_oh_units_wkly AS DECIMAL(18,4)) AS str_oh_units_wkly,
           CAST(m_sales_units_before_returns AS DECIMAL(18,4)) AS sales_units_before_returns,
           CAST(m_return_units AS DECIMAL(18,4)) AS return_units,
           CAST(CAST(m_sales_amount_before_returns AS DECIMAL(18,4)) + CAST(m_return_amount AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS sales_amount,
           CAST(m_sales_amount_before_returns AS DECIMAL(18,4)) AS sales_amount_before_returns,
           CAST(m_return_amount AS DECIMAL(18,4)) AS return_amount,
           h_tt_time_calculations AS time_tag,
           h_w_week AS feed_week
    FROM pos_feed_ca) ca
),
loaded AS (
    SELECT DISTINCT f.payment_vendor_nbr, c.forecastperiod, c.forecastweeklong, c.reportendingdate
    FROM pos_facts f JOIN fiscal_weeks c ON c.forecastperiod = f.forecastperiod
),
wanted AS (
    SELECT CAST(l.reportendingdate + INTERVAL 2 DAY AS DATE) AS processtime, l.forecastperiod, l.payment_vendor_nbr,
           merch_vendor_nbr, merch_vendor, week, category, sku, upc, storenumber, model_number, store_weeks, str_oh_units_wkly, sales_units_before_returns, return_units, sales_amount, sales_amount_before_returns, return_amount
    FROM tagged t JOIN loaded l ON l.payment_vendor_nbr = t.feed_vendor AND l.forecastweeklong = t.feed_week
),
counted AS (
    SELECT payment_vendor_nbr, forecastperiod, merch_vendor_nbr, merch_vendor, week, category, sku, upc, storenumber, model_number, store_weeks, str_oh_units_wkly, sales_units_before_returns, return_units, sales_amount, sales_amount_before_returns, return_amount, count(*) AS n
    FROM wanted GROUP BY ALL
    UNION ALL
    SELECT payment_vendor_nbr, forecastperiod, merch_vendor_nbr, merch_vendor, week, category, sku, upc, storenumber, model_number, store_weeks, str_oh_units_wkly, sales_units_before_returns, return_units, sales_amount, sales_amount_before_returns, return_amount, -count(*) AS n
    FROM pos_facts GROUP BY ALL
),
changed AS (
    SELECT DISTINCT payment_vendor_nbr, forecastperiod
    FROM (SELECT payment_vendor_nbr, forecastperiod, merch_vendor_nbr, merch_vendor, week, category, sku, upc, storenumber, model_number, store_weeks, str_oh_units_wkly, sales_units_before_returns, return_units, sales_amount, sales_amount_before_returns, return_amount, sum(n) AS n FROM counted GROUP BY ALL)
    WHERE n <> 0
)
SELECT w.* FROM wanted w JOIN changed USING (payment_vendor_nbr, forecastperiod)
