-- For each year and scanned column, the place of the header that supplies it.
WITH wanted (column_name, first_choice, second_choice) AS (
    VALUES
        ('record_id', 'record_id', NULL),
        ('physician_npi', 'physician_npi', NULL),
        ('covered_recipient_first_name', 'covered_recipient_first_name', 'physician_first_name'),
        ('covered_recipient_last_name', 'covered_recipient_last_name', 'physician_last_name'),
        ('covered_recipient_specialty_1', 'physician_specialty', 'covered_recipient_specialty_1'),
        ('recipient_city', 'recipient_city', NULL),
        ('recipient_state', 'recipient_state', NULL),
        ('teaching_hospital_name', 'teaching_hospital_name', NULL),
        ('maker_name', 'applicable_manufacturer_or_applicable_gpo_making_payment_name', NULL),
        ('total_amount_of_payment_usdollars', 'total_amount_of_payment_usdollars', NULL),
        ('date_of_payment', 'date_of_payment', NULL),
        ('nature', 'nature_of_payment_or_transfer_of_value', NULL),
        ('device_name', 'name_of_associated_device_or_medical_supply', NULL)
),
files AS (SELECT *, [lower(header) FOR header IN headers] AS names FROM {{chosen_files}})
SELECT source_year, column_name,
    coalesce(list_position(names, first_choice), list_position(names, second_choice)) AS place,
    headers[place] AS source_header
FROM files, wanted
