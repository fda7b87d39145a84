-- Whether the enclosing row's specialty is a tracked one.
SELECT regexp_matches(covered_recipient_specialty_1, 'Orthopaedic|Orthopedic|Hand|Spine|Physical Medicine')
