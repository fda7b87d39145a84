-- The fact rows whose date_key is a day of the calendar, with that day's attributes.
SELECT * FROM fact_payments JOIN {{create_dimensions}} USING (date_key)
