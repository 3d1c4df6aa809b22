-- The distinct media URNs of every creative and post response.
SELECT * EXCLUDE (place) FROM linkedin_media WHERE kind != 'creative_list'
