WITH t AS (
  SELECT account_id, CAST(start_ts AS DATE) AS first_day, CAST(end_ts AS DATE) AS last_day
  FROM agreement
  WHERE (trial_flag IS NULL OR trial_flag IN ('', 'N')) AND status IN ('Active', 'Expired') AND CAST(end_ts AS DATE) >= CAST(start_ts AS DATE)
),
-- Every covered day; days in a row differ from their row number by the same amount.
days AS (SELECT DISTINCT account_id, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day FROM t),
numbered AS (SELECT account_id, day, day - CAST(row_number() OVER (PARTITION BY account_id ORDER BY day) AS INTEGER) AS run FROM days),
stretches AS (SELECT account_id, min(day) AS cover_start, max(day) AS cover_end FROM numbered GROUP BY account_id, run)
SELECT s.account_id, s.cover_start, s.cover_end,
       (SELECT count(*) FROM t WHERE t.account_id = s.account_id AND t.first_day BETWEEN s.cover_start AND s.cover_end) AS agreements,
       CAST(lead(s.cover_start) OVER (PARTITION BY s.account_id ORDER BY s.cover_start) - s.cover_end - 1 AS INTEGER) AS gap_days
FROM stretches s
