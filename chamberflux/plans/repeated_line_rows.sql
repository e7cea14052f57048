-- Lines ingested more than once.
SELECT file_id, line_no, CAST(count(*) AS BIGINT) AS copies
FROM log_lines
GROUP BY file_id, line_no
HAVING count(*) > 1
