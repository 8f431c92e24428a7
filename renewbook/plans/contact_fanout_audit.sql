SELECT c.person_id, CAST(c.n AS BIGINT) AS contact_rows,
       CAST((SELECT count(*) FROM agreement g WHERE g.person_id = c.person_id) AS BIGINT) AS agreements
FROM (SELECT person_id, count(*) AS n FROM contact WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) >= 2) c
