-- The least squares line of ln(clicks) on ln(spend) for each account.
SELECT source, account_id, count(*) AS days, regr_intercept(ln(clicks), ln(spend)) AS intercept,
    regr_slope(ln(clicks), ln(spend)) AS elasticity,
    CASE WHEN count(DISTINCT clicks) > 1 THEN corr(ln(clicks), ln(spend)) ** 2 END AS r_squared
FROM paid_days
WHERE spend > 0 AND clicks > 0
GROUP BY ALL
HAVING days >= 14 AND count(DISTINCT spend) > 1
