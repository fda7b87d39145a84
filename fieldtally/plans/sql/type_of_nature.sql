-- The payment type of the enclosing row's nature.
SELECT CASE
    WHEN lower(nature) LIKE '%royalt%' THEN 'Royalty'
    WHEN lower(nature) LIKE '%consult%' THEN 'Consulting'
    WHEN regexp_matches(lower(nature), 'speaker|educ') THEN 'Speaking / Education'
    WHEN lower(nature) LIKE '%research%' THEN 'Research'
    WHEN regexp_matches(lower(nature), 'food|beverage') THEN 'Meals & Events'
    WHEN lower(nature) LIKE '%travel%' THEN 'Travel'
    ELSE 'Other'
END
