-- The ten zone-hours where requests most outnumber available drivers.
SELECT *
FROM vw_demand_supply_gap
WHERE supply > 0
ORDER BY demand_supply_ratio DESC, hour, city, zone_id
LIMIT 10
