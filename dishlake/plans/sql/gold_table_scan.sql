SELECT * FROM {{gold_external_table}}
