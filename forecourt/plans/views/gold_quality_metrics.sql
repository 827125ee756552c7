-- Rejects per ingestion date, in total and by the fields that their reasons mention.
SELECT
    ingestion_date,
    count(*) AS rejected_count,
    count_if(contains(validation_errors, 'Quantity')) AS quantity_errors,
    count_if(contains(validation_errors, 'Make')) AS make_errors,
    count_if(contains(validation_errors, 'Year')) AS year_errors,
    count_if(contains(validation_errors, 'Month')) AS month_errors
FROM {quarantine}
GROUP BY ALL
