-- The same records that a batch over all responses gives.
SELECT * FROM linkedin_entity_records
