-- Per drop file: lines, blank lines, whether its header has the measures, malformed lines and rows kept.
WITH headers AS (
    SELECT file_name,
           string_split(replace(regexp_replace(line, '^\x{FEFF}', ''), '.', '_'), ',') AS names
    FROM extract_lines
    WHERE line_no = 1
), files AS (
    SELECT file_name, len(names) AS width,
           list_contains(names, 'Sales') AND list_contains(names, 'Profit')
               AND list_contains(names, 'Quantity') AND list_contains(names, 'Discount') AS accepted
    FROM headers
), classified AS (
    SELECT l.file_name, l.line_no, l.line, l.received_at, coalesce(f.accepted, false) AS accepted, f.width,
           -- fields = commas outside quoted segments + 1
           length(regexp_replace(l.line, '"[^"]*"', '', 'g'))
               - length(replace(regexp_replace(l.line, '"[^"]*"', '', 'g'), ',', '')) + 1 AS n_fields
    FROM extract_lines l LEFT JOIN files f ON l.file_name = f.file_name
)
SELECT file_name,
       max(received_at) AS received_at,
       count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS blank,
       bool_and(accepted) AS accepted,
       count(*) FILTER (WHERE accepted AND line_no > 1 AND line <> '' AND n_fields <> width) AS malformed,
       count(*) FILTER (WHERE accepted AND line_no > 1 AND line <> '' AND n_fields = width) AS rows_kept
FROM classified
GROUP BY file_name
