-- Owners of an account with positive equity in each ISO week since 2019.
WITH funded AS (
    SELECT DISTINCT CAST(date_trunc('week', b."asof") AS DATE) AS dt, o.owner_id
    FROM daily_balances b JOIN account_owners o ON b.account_id = o.account_id
    WHERE b.equity > 0 AND b."asof" >= DATE '2019-01-01'
)
SELECT * FROM funded
