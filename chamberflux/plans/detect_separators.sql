-- Separator per file: the character whose 51st occurrence comes first in file order.
WITH lines AS (
    SELECT DISTINCT file_id, line_no, line FROM log_lines
),
counted AS (
    SELECT file_id, line_no, line,
           length(line) - length(replace(line, chr(9), '')) AS tabs,
           length(line) - length(replace(line, ',', '')) AS commas
    FROM lines
),
running AS (
    SELECT *,
           coalesce(sum(tabs) OVER w, 0) AS tabs_before,
           coalesce(sum(commas) OVER w, 0) AS commas_before
    FROM counted
    WINDOW w AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
tab_hit AS (
    SELECT file_id, line_no AS t_line,
           list_sum(list_transform(string_split(line, chr(9))[1:CAST(51 - tabs_before AS INTEGER)], lambda x: length(x) + 1)) AS t_pos
    FROM running WHERE tabs_before < 51 AND tabs_before + tabs >= 51
),
comma_hit AS (
    SELECT file_id, line_no AS c_line,
           list_sum(list_transform(string_split(line, ',')[1:CAST(51 - commas_before AS INTEGER)], lambda x: length(x) + 1)) AS c_pos
    FROM running WHERE commas_before < 51 AND commas_before + commas >= 51
),
totals AS (
    SELECT file_id, CAST(sum(tabs) AS BIGINT) AS tabs, CAST(sum(commas) AS BIGINT) AS commas FROM counted GROUP BY file_id
)
SELECT t.file_id,
       CASE
         WHEN th.t_line IS NULL AND ch.c_line IS NULL THEN NULL
         WHEN ch.c_line IS NULL THEN chr(9)
         WHEN th.t_line IS NULL THEN ','
         WHEN th.t_line < ch.c_line OR (th.t_line = ch.c_line AND th.t_pos < ch.c_pos) THEN chr(9)
         ELSE ','
       END AS separator,
       t.tabs, t.commas
FROM totals t
LEFT JOIN tab_hit th USING (file_id)
LEFT JOIN comma_hit ch USING (file_id)
