-- Canadian feed rows in the common POS columns, with time tag and week-filter label.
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
