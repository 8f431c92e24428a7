WITH t AS (SELECT agreement_id, end_ts + INTERVAL 1 DAY AS e1, start_ts AS b1 FROM agreement),
m AS (
  SELECT agreement_id,
    CAST((12 * (year(e1) - year(b1)) + month(e1) - month(b1)) AS HUGEINT) * 2678400000000
      + CASE WHEN day(e1) = day(b1) OR (CAST(e1 AS DATE) = last_day(e1) AND CAST(b1 AS DATE) = last_day(b1)) THEN 0
             ELSE CAST(day(e1) - day(b1) AS HUGEINT) * 86400000000
                  + (epoch_us(e1) - epoch_us(date_trunc('day', e1))) - (epoch_us(b1) - epoch_us(date_trunc('day', b1))) END
      AS m_us
  FROM t
)
SELECT agreement_id,
       CAST(sign(m_us * 10) * ((2 * abs(m_us * 10) + 2678400000000) // (2 * 2678400000000)) / 10 AS DECIMAL(5,1)) AS term_months
FROM m
