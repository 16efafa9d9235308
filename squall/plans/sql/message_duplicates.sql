-- messages delivered more than once with identical key and value
SELECT "partition", "key", "value", count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM messages GROUP BY "partition", "key", "value" HAVING count(*) > 1
