SELECT source_file_name, rejection_reason, count(*) AS rejected_rows, round(sum(sales), 2)::DOUBLE AS sales_total
FROM rejects
GROUP BY ALL
