SELECT *, count(*) OVER (PARTITION BY record_id) AS versions
FROM (SELECT DISTINCT * FROM {{disclosures}} WHERE record_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY received_at DESC, program_year DESC, covered_recipient_type DESC, physician_npi DESC,
        covered_recipient_first_name DESC, covered_recipient_last_name DESC, covered_recipient_specialty_1 DESC,
        recipient_city DESC, recipient_state DESC, teaching_hospital_name DESC, maker_name DESC,
        total_amount_of_payment_usdollars DESC, date_of_payment DESC, payment_form DESC, nature DESC,
        device_name DESC, contextual_information DESC
) = 1
