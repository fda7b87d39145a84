-- Every row of the enclosing "source" with its cleaned values, and the reason if it is invalid.
WITH texts AS (
    SELECT *,
        '^[\s\x0B\x85\pZ]+|[\s\x0B\x85\pZ]+$' AS outer_space,
        regexp_replace(translate(total_amount_of_payment_usdollars, ',$', ''), outer_space, '', 'g') AS number
    FROM source
),
cleaned AS (
    SELECT * REPLACE (regexp_replace(coalesce(device_name, ''), outer_space, '', 'g') AS device_name),
        {{company_of_maker}} AS company_name,
        {{type_of_nature}} AS payment_type,
        regexp_replace(concat(covered_recipient_first_name, ' ', covered_recipient_last_name), outer_space, '', 'g')
            AS surgeon_name,
        coalesce(physician_npi, '') AS npi,
        regexp_replace(coalesce(covered_recipient_specialty_1, 'Unknown'), outer_space, '', 'g') AS specialty,
        coalesce(array_to_string([
            upper(word[1]) || lower(word[2:])
            FOR word IN regexp_extract_all(regexp_replace(recipient_city, outer_space, '', 'g'), '\pL+|\PL+')
        ], ''), '') AS city,
        upper(regexp_replace(coalesce(recipient_state, ''), outer_space, '', 'g')) AS state,
        regexp_replace(coalesce(teaching_hospital_name, ''), outer_space, '', 'g') AS hospital_name,
        CASE WHEN regexp_full_match(date_of_payment, '\d\d?/\d\d?/\d{4}') AND date_of_payment NOT LIKE '%0000'
            THEN try_strptime(date_of_payment, '%m/%d/%Y')::DATE END AS payment_date,
        CASE WHEN regexp_full_match(number, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(if(abs(try_cast(number AS DOUBLE)) < 0.001, '0', number) AS DECIMAL(14, 2))
        END AS payment_usd
    FROM texts
)
SELECT *,
    year(payment_date)::INT AS payment_year,
    month(payment_date)::INT AS payment_month,
    quarter(payment_date)::INT AS payment_quarter,
    CASE
        WHEN payment_usd IS NULL OR payment_usd <= 0 THEN 'amount'
        WHEN payment_date IS NULL THEN 'date'
        WHEN length(state) <> 2 THEN 'state'
        WHEN year(payment_date) NOT BETWEEN 2018 AND 2024 THEN 'year'
    END AS reason
FROM cleaned
