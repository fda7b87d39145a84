WITH dim_surgeon AS {{build_dim_surgeon}},
fact_payments AS {{facts_by_name_and_state}}
SELECT * FROM {{load_validation}}
