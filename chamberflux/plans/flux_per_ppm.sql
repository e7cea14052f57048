-- Flux of a 1 ppm reading for every valid run and every gas with a molar mass.
WITH versions AS (
    SELECT DISTINCT * FROM run_params
),
current AS (
    SELECT * FROM versions v
    WHERE set_at = (SELECT max(set_at) FROM versions w WHERE w.file_id = v.file_id)
),
valid AS (
    SELECT * FROM current
    WHERE total_cycles >= 1 AND samples_per_cycle >= 1 AND minutes_per_sample >= 1 AND blank_index >= 1
      AND discard_minutes >= 0 AND soil_surface_area <> 0 AND isfinite(soil_surface_area)
      AND isfinite(flow_rate) AND blank_mode IN ('multiplexed', 'single')
)
SELECT v.file_id, m.gas,
       1e-6 / (0.082057366080960e0 * 298.15e0 / 1) * v.flow_rate / v.soil_surface_area * m.molar_mass * 1e9 AS flux_per_ppm
FROM valid v CROSS JOIN gas_masses m
