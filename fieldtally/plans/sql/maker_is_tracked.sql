-- Whether the enclosing row's maker_name belongs to a tracked company.
SELECT regexp_matches(
    upper(maker_name),
    'VELTRANA|KORNADYNE|OSSIVAR|QUORREL|BEXMET|DRUVANE|SYLTHOR|THRALE.*FENNOW|AXOMERE|PELLORIN MEDICAL'
        || '|EXUVANT|CORMIDEX|MEDRAVO'
)
