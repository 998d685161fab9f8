-- Ownership rows naming an owner missing from the owner snapshot.
SELECT a.account_id, a.owner_id,
       EXISTS (SELECT 1 FROM daily_balances b WHERE b.account_id = a.account_id AND b.equity > 0) AS funded
FROM account_owners a
WHERE NOT EXISTS (SELECT 1 FROM owners o WHERE o.owner_id = a.owner_id)
