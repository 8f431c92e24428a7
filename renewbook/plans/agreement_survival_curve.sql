WITH w AS (
  SELECT agreement_number, min(start_ts) AS b1, max(end_ts) AS e0 FROM agreement
  WHERE (trial_flag IS NULL OR trial_flag IN ('', 'N')) AND status IN ('Active', 'Expired', 'Superseded') AND end_ts IS NOT NULL
  GROUP BY agreement_number
),
u AS (
  SELECT year(b1) AS start_year, b1, e0 > TIMESTAMP '2026-01-01' AS runs,
         CASE WHEN e0 > TIMESTAMP '2026-01-01' THEN TIMESTAMP '2026-01-01' ELSE e0 + INTERVAL 1 DAY END AS e1
  FROM w WHERE b1 < TIMESTAMP '2026-01-01' AND e0 >= b1
),
-- Whole months: one less where the last month is not complete.
l AS (
  SELECT start_year, runs, 12 * (year(e1) - year(b1)) + month(e1) - month(b1)
    - CASE WHEN day(e1) = day(b1) OR (CAST(e1 AS DATE) = last_day(e1) AND CAST(b1 AS DATE) = last_day(b1)) THEN 0
           WHEN (day(e1), CAST(e1 AS TIME)) < (day(b1), CAST(b1 AS TIME)) THEN 1 ELSE 0 END AS lifetime
  FROM u
),
grid AS (SELECT start_year, unnest(generate_series(0, max(lifetime))) AS months FROM l GROUP BY start_year),
counted AS (
  SELECT g.start_year, CAST(g.months AS INTEGER) AS months, count(*) FILTER (WHERE l.lifetime >= g.months) AS at_risk,
         count(*) FILTER (WHERE l.lifetime = g.months AND NOT l.runs) AS ended, count(*) FILTER (WHERE l.lifetime = g.months AND l.runs) AS running
  FROM grid g JOIN l ON l.start_year = g.start_year GROUP BY g.start_year, g.months
)
SELECT CAST(start_year AS INTEGER) AS start_year, months, at_risk, ended, running,
       product(1 - ended / at_risk) OVER (PARTITION BY start_year ORDER BY months) AS survival
FROM counted
