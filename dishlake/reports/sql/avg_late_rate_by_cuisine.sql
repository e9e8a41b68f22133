SELECT cuisine, avg(late_rate) AS avg_late_rate FROM {{gold_rows}} GROUP BY cuisine
