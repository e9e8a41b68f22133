WITH cells AS (
    SELECT source_table, file_path, column_no::INT AS column_no,
           nullif(header[column_no], '') AS column_name,
           CASE WHEN NOT is_header THEN nullif(cells[column_no], '') END AS cell
    FROM (SELECT *, generate_subscripts(header, 1) AS column_no FROM {{csv_lines}})
)
SELECT source_table, file_path, column_no, column_name,
       count(cell) AS filled_cells,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count(TRY_CAST(regexp_extract(cell, '^-?\d+$') AS INT)) THEN 'int'
           WHEN count(TRY_CAST(regexp_extract(cell, '^-?\d+$') AS BIGINT)) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(cell, '-?\d+(\.\d+)?')) THEN 'double'
           WHEN count(TRY_CAST(cell AS TIMESTAMP)) FILTER (cell NOT LIKE '0000%' AND regexp_full_match(
               cell, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')) THEN 'timestamp'
           ELSE 'string'
       END AS inferred_type
FROM cells
GROUP BY source_table, file_path, column_no, column_name
