SELECT file_path,
       TRY_CAST(regexp_extract(cells[list_position(header, 'restaurant_id')], '^-?\d+$') AS BIGINT)
           AS restaurant_id,
       nullif(cells[list_position(header, 'name')], '') AS name,
       nullif(cells[list_position(header, 'cuisine')], '') AS cuisine,
       nullif(cells[list_position(header, 'city')], '') AS city,
       nullif(cells[list_position(header, 'address')], '') AS address,
       nullif(cells[list_position(header, 'licence_no')], '') AS licence_no
FROM {{csv_lines}}
WHERE source_table = 'restaurant_csv_lines' AND NOT is_header
