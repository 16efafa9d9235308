-- per snapshot: lines parsed and lines set aside for a wrong field count
WITH t AS (SELECT snapshot_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS txt FROM snapshot_lines),
b AS (SELECT snapshot_id, len(regexp_split_to_array(txt, '\s+')) AS n FROM t WHERE txt <> '' AND NOT starts_with(txt, '#')),
c AS (SELECT snapshot_id, count(*) FILTER (WHERE n = 22) AS parsed_lines, count(*) FILTER (WHERE n <> 22) AS rejected_lines
      FROM b GROUP BY snapshot_id)
SELECT snapshot_id, parsed_lines, rejected_lines, rejected_lines / (parsed_lines + rejected_lines) AS rejected_share FROM c
