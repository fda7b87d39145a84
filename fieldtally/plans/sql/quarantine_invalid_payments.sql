WITH source AS {{filter_tracked_payments}}
SELECT record_id, total_amount_of_payment_usdollars, date_of_payment, recipient_state, reason
FROM {{cleaned_source}}
WHERE reason IS NOT NULL
