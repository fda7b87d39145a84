-- The enclosing row's six surgeon attributes in the form in which they are compared.
SELECT [lower(rtrim(text, ' ')) FOR text IN [surgeon_name, npi, specialty, city, state, hospital_name]]
