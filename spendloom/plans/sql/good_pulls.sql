-- The requests of the pulls whose figures may be used.
SELECT * FROM pull_requests WHERE pull_id IN (SELECT pull_id FROM validate_pulls WHERE verdict = 'good')
