WITH source AS {{filter_tracked_payments}}
SELECT * FROM {{valid_source}}
