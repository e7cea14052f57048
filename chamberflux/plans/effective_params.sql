-- Latest distinct parameter version per run, with its validation status.
WITH versions AS (
    SELECT DISTINCT * FROM run_params
),
latest AS (
    SELECT file_id, max(set_at) AS set_at, CAST(count(DISTINCT set_at) AS BIGINT) AS versions
    FROM versions GROUP BY file_id
),
current AS (
    SELECT v.*, l.versions FROM versions v JOIN latest l USING (file_id, set_at)
)
SELECT file_id, total_cycles, samples_per_cycle, minutes_per_sample, discard_minutes, flow_rate,
       soil_surface_area, blank_mode, blank_index, set_at, versions,
       CASE
         WHEN total_cycles IS NULL OR samples_per_cycle IS NULL OR minutes_per_sample IS NULL
           OR discard_minutes IS NULL OR flow_rate IS NULL OR soil_surface_area IS NULL
           OR blank_mode IS NULL OR blank_index IS NULL THEN 'invalid'
         WHEN total_cycles < 1 OR samples_per_cycle < 1 OR minutes_per_sample < 1 OR blank_index < 1 THEN 'invalid'
         WHEN discard_minutes < 0 THEN 'invalid'
         WHEN soil_surface_area = 0 OR NOT isfinite(soil_surface_area) THEN 'invalid'
         WHEN NOT isfinite(flow_rate) THEN 'invalid'
         WHEN blank_mode NOT IN ('multiplexed', 'single') THEN 'invalid'
         ELSE 'valid'
       END AS status
FROM current
