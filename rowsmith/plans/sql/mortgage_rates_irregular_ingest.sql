SELECT CAST(strptime(date, '%Y-%m') AS DATE) AS date, fed_fund_rate, average_30_year_mortgage_rate FROM mortgage_rates
