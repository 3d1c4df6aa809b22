-- Each account's creatives.
SELECT * EXCLUDE (response_id, place, post) FROM linkedin_listed_creatives
