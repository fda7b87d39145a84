SELECT * EXCLUDE (description) FROM {{described_surgeons}}
