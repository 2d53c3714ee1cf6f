-- Runs of days on which a group had paid out more than it had collected.
WITH moves AS (
  SELECT groupid, CAST(date AS DATE) AS day, credit_value AS amount FROM (SELECT DISTINCT * FROM receipts) WHERE is_active = 1
  UNION ALL
  SELECT groupid, CAST(date AS DATE), -debit_value FROM (SELECT DISTINCT * FROM payouts) WHERE is_active = 1),
daily AS (SELECT groupid, day, SUM(SUM(amount)) OVER (PARTITION BY groupid ORDER BY day) AS balance FROM moves GROUP BY groupid, day),
-- A gap starts on a short day after none, and ends before the next day that is not short.
marked AS (SELECT *, LAG(balance) OVER (PARTITION BY groupid ORDER BY day) AS before FROM daily),
starts AS (SELECT groupid, day AS from_day FROM marked WHERE balance < 0 AND (before IS NULL OR before >= 0)),
gaps AS (
  SELECT s.groupid, s.from_day, (SELECT MIN(d.day) FROM daily d WHERE d.groupid = s.groupid AND d.day > s.from_day AND d.balance >= 0) AS ends
  FROM starts s)
SELECT g.groupid AS group_id, g.from_day, CAST(g.ends - 1 AS DATE) AS to_day, CAST(-MIN(d.balance) AS DECIMAL(38,2)) AS deepest,
       arg_min(d.day, (d.balance, d.day)) AS deepest_on
FROM gaps g JOIN daily d ON d.groupid = g.groupid AND d.day >= g.from_day AND (g.ends IS NULL OR d.day < g.ends)
GROUP BY g.groupid, g.from_day, g.ends
