-- The published disclosures under the short column names.
SELECT * RENAME (
    applicable_manufacturer_or_applicable_gpo_making_payment_name AS maker_name,
    form_of_payment_or_transfer_of_value AS payment_form,
    nature_of_payment_or_transfer_of_value AS nature,
    name_of_associated_device_or_medical_supply AS device_name
)
FROM general_payments
