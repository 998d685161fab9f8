-- Funded owners who did not use the trading or data APIs in the four weeks before, for weeks whose four weeks lie within the logs.
SELECT f.dt, f.owner_id
FROM weekly_funded_owners f
WHERE f.dt - 28 >= (SELECT min(dt) FROM build_activity) AND NOT EXISTS (
    FROM build_activity a
    WHERE a.owner_id = f.owner_id AND a.dt >= f.dt - 28 AND a.dt < f.dt
      AND access_kind IN ('live_v1', 'live_v2', 'paper_v1', 'paper_v2', 'data'))
