-- Counts of known owners, as made and by key; equal rows of both count once.
FROM direct_activity WHERE owner_id IS NOT NULL
UNION
FROM key_attributed_activity WHERE owner_id IS NOT NULL
