WITH RECURSIVE readable AS (
  SELECT DISTINCT ON (listing_id, link) listing_id, link, json_array_length(doc, '$.value') AS records,
    nullif(if(json_type(doc, '$.nextLink') = 'VARCHAR', doc ->> '$.nextLink', NULL), '') AS next_link
  FROM (SELECT *, try_cast(body AS JSON) AS doc FROM list_pages)
  WHERE json_type(doc, '$.value') = 'ARRAY'
  ORDER BY page_id DESC
), walk AS (
  SELECT listing_id, 1 AS pages, records, next_link, []::VARCHAR[] AS seen FROM readable WHERE link IS NULL
  UNION ALL
  SELECT walk.listing_id, pages + 1, walk.records + page.records, page.next_link, list_append(seen, page.link)
  FROM walk JOIN readable page ON page.listing_id = walk.listing_id AND page.link = walk.next_link
  WHERE NOT list_contains(seen, page.link)
)
SELECT listing_id,
  CASE WHEN pages IS NULL THEN 'broken' WHEN next_link IS NULL THEN 'complete'
       WHEN list_contains(seen, next_link) THEN 'loop' ELSE 'broken' END AS outcome,
  coalesce(pages, 0)::BIGINT AS pages, coalesce(records, 0)::BIGINT AS records, next_link AS stop_link
FROM (SELECT DISTINCT listing_id FROM list_pages)
LEFT JOIN (SELECT DISTINCT ON (listing_id) * FROM walk ORDER BY pages DESC) USING (listing_id)
