SELECT * FROM {{disclosures}} WHERE {{maker_is_tracked}} AND {{specialty_is_relevant}}
