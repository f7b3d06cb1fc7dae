-- Calendar row of the highest period loaded for any vendor.
SELECT forecastperiod, forecastweeklong, reportstartingdate, reportendingdate
FROM fiscal_weeks
WHERE forecastperiod = (SELECT max(forecastperiod) FROM pos_facts)
