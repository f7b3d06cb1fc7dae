-- Highest loaded period of each configured vendor, NULL when it has none.
SELECT CAST(v.payment_vendor_nbr AS BIGINT) AS payment_vendor_nbr,
       (SELECT max(f.forecastperiod) FROM pos_facts f WHERE f.payment_vendor_nbr = v.payment_vendor_nbr) AS latest_period
FROM (VALUES (30050001), (40070002), (40070003)) v(payment_vendor_nbr)
