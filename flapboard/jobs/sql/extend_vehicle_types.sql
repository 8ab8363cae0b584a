SELECT type_code, label, is_documented, false AS added FROM vehicle_types
UNION
SELECT type_code, type_code, false, true
FROM {{vehicle_offers}} ANTI JOIN vehicle_types USING (type_code)
