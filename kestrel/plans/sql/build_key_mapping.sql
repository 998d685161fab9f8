-- Every owner seen with each API key.
SELECT DISTINCT key_id, owner_id FROM categorise_logs WHERE length(key_id) > 0
