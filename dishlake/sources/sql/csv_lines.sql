-- Every non-blank archived line with its cells, and the header of its file.
WITH lines AS (
    SELECT 'order_csv_lines' AS source_table, * FROM order_csv_lines
    UNION ALL
    SELECT 'restaurant_csv_lines', * FROM restaurant_csv_lines
), split AS (
    SELECT *,
           [CASE WHEN regexp_full_match(cell, '".*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM lines
    WHERE trim(line, ' ') <> ''
)
SELECT *,
       line_no = min(line_no) OVER file AS is_header,
       first(line) OVER file AS header_line,
       first(cells) OVER file AS header
FROM split
WINDOW file AS (PARTITION BY source_table, file_path ORDER BY line_no)
