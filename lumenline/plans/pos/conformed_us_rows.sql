-- US feed rows (both vendor programs) in the common POS columns, with time tag and week-filter label.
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
