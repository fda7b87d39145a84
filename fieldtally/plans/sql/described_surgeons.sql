-- The surgeon dimension that the staging table gives, with each row's description.
WITH spellings AS (
    FROM {{screened_payments}}
    WHERE geo_key IS NOT NULL AND description[1] <> ''
    QUALIFY row_number() OVER (
        PARTITION BY description ORDER BY surgeon_name, npi, specialty, city, state, hospital_name
    ) = 1
)
SELECT
    row_number() OVER (
        ORDER BY description[1], description[2] NULLS FIRST, description[3] NULLS FIRST, description[4] NULLS FIRST,
            description[5], description[6] NULLS FIRST
    ) AS surgeon_key,
    surgeon_name, npi, specialty, city, state, hospital_name, description
FROM spellings
