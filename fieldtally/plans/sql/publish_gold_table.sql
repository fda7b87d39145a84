SELECT *, strftime(payment_date, '%Y-Q') || quarter(payment_date) AS year_quarter
FROM raw_payments
WHERE lower(rtrim(company_name, ' ')) IN (SELECT lower(rtrim(company_name, ' ')) FROM dim_company WHERE is_focal)
