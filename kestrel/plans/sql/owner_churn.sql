-- Owners per month before 2024-04-01: active, not active in the month after (unknown for the last), and back after a month or more away.
WITH months AS (SELECT DISTINCT date_trunc('month', dt) AS month, owner_id FROM build_activity WHERE dt < DATE '2024-04-01')
SELECT CAST(m.month AS DATE) AS month, count(*) AS active,
       if(m.month < (SELECT max(month) FROM months), count_if(after.month IS NULL), NULL) AS churned,
       count_if(before.month IS NULL AND m.month > first.month) AS returning
FROM months m
JOIN (SELECT owner_id, min(month) AS month FROM months GROUP BY owner_id) first USING (owner_id)
LEFT JOIN months after ON after.owner_id = m.owner_id AND after.month = m.month + INTERVAL 1 MONTH
LEFT JOIN months before ON before.owner_id = m.owner_id AND before.month = m.month - INTERVAL 1 MONTH
GROUP BY m.month
