-- The readable lines under the scanned column names, and whether each passes the filter.
WITH places AS (SELECT source_year, map(list(column_name), list(place)) AS place FROM {{column_sources}} GROUP BY ALL),
scanned AS (
    SELECT source_year,
        fields[place['record_id']] AS record_id,
        fields[place['physician_npi']] AS physician_npi,
        fields[place['covered_recipient_first_name']] AS covered_recipient_first_name,
        fields[place['covered_recipient_last_name']] AS covered_recipient_last_name,
        fields[place['covered_recipient_specialty_1']] AS covered_recipient_specialty_1,
        fields[place['recipient_city']] AS recipient_city,
        fields[place['recipient_state']] AS recipient_state,
        fields[place['teaching_hospital_name']] AS teaching_hospital_name,
        fields[place['maker_name']] AS maker_name,
        fields[place['total_amount_of_payment_usdollars']] AS total_amount_of_payment_usdollars,
        fields[place['date_of_payment']] AS date_of_payment,
        fields[place['nature']] AS nature,
        fields[place['device_name']] AS device_name,
        place['covered_recipient_specialty_1'] IS NULL AS lacks_specialty, headers, fields
    FROM {{split_lines}} JOIN places USING (source_year)
    WHERE problem IS NULL OR problem = 'too_few_fields'
)
SELECT * EXCLUDE (lacks_specialty), {{maker_is_tracked}} AND (lacks_specialty OR {{specialty_is_relevant}}) AS tracked
FROM scanned
