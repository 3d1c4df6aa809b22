-- Each JSON row of every pull, numbered in arrival order.
SELECT pull_id, platform, row_number() OVER (PARTITION BY pull_id ORDER BY page_no, place) AS row_no, item
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM page_items)
