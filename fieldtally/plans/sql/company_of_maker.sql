-- The company label of the enclosing row's maker_name.
SELECT CASE
    WHEN regexp_matches(upper(maker_name), 'VELTRANA|KORNADYNE|OSSIVAR') THEN 'Veltrana'
    WHEN regexp_matches(upper(maker_name), 'QUORREL|BEXMET') THEN 'Quorrel Bexmet'
    WHEN regexp_matches(upper(maker_name), 'DRUVANE|SYLTHOR|JASKELL') THEN 'Jaskell Group'
    WHEN upper(maker_name) LIKE '%THRALE%' AND upper(maker_name) LIKE '%FENNOW%' THEN 'Thrale+Fennow'
    WHEN upper(maker_name) LIKE '%AXOMERE%' THEN 'Axomere'
    WHEN upper(maker_name) LIKE '%PELLORIN%' THEN 'Pellorin Medical'
    ELSE 'Other Makers'
END
