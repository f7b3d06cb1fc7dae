-- Calendar weeks with no facts for each configured vendor, newest first, then by vendor.
SELECT CAST(v.payment_vendor_nbr AS BIGINT) AS payment_vendor_nbr, c.forecastperiod, c.forecastweeklong,
       c.reportstartingdate, c.reportendingdate
FROM (VALUES (30050001), (40070002), (40070003)) v(payment_vendor_nbr), fiscal_weeks c
WHERE NOT EXISTS (SELECT 1 FROM pos_facts f WHERE f.payment_vendor_nbr = v.payment_vendor_nbr
                                              AND f.forecastperiod = c.forecastperiod)
ORDER BY c.forecastperiod DESC, v.payment_vendor_nbr
