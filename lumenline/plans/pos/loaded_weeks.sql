-- Calendar weeks for which each vendor has facts.
SELECT DISTINCT f.payment_vendor_nbr, f.forecastperiod, c.forecastweeklong, c.reportstartingdate, c.reportendingdate
FROM pos_facts f JOIN fiscal_weeks c ON c.forecastperiod = f.forecastperiod
