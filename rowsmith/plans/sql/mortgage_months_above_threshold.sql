SELECT CAST(strptime(date, '%Y-%m') AS DATE) AS date, fed_fund_rate, average_30_year_mortgage_rate AS avg_rate_30year
FROM mortgage_rates WHERE fed_fund_rate > 0.1
