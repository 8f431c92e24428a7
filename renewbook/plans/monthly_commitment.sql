WITH t AS (SELECT agreement_id, contract_value, end_ts + INTERVAL 1 DAY AS e1, start_ts AS b1 FROM agreement),
m AS (
  SELECT agreement_id, contract_value,
    CAST((12 * (year(e1) - year(b1)) + month(e1) - month(b1)) AS HUGEINT) * 2678400000000
      + CASE WHEN day(e1) = day(b1) OR (CAST(e1 AS DATE) = last_day(e1) AND CAST(b1 AS DATE) = last_day(b1)) THEN 0
             ELSE CAST(day(e1) - day(b1) AS HUGEINT) * 86400000000
                  + (epoch_us(e1) - epoch_us(date_trunc('day', e1))) - (epoch_us(b1) - epoch_us(date_trunc('day', b1))) END
      AS m_us
  FROM t
),
l AS (
  SELECT agreement_id, CAST(contract_value * 10000 AS HUGEINT) AS c4,
         sign(m_us * 10) * ((2 * abs(m_us * 10) + 2678400000000) // (2 * 2678400000000)) AS l10
  FROM m
)
SELECT agreement_id, CAST(l10 / 10 AS DECIMAL(5,1)) AS term_months,
       CAST(CASE WHEN l10 <> 0 THEN sign(c4) * sign(l10) * ((2 * abs(c4) + abs(10 * l10)) // (2 * abs(10 * l10))) END / 100 AS DECIMAL(20,2)) AS monthly_commitment
FROM l
