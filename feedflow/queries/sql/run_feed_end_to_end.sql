WITH elements AS (
    SELECT *, timezone('UTC', received_at)::DATE AS report_date FROM document_elements
), transfers AS (
    SELECT report_date, count(nullif(id, '')) AS published, count(object) AS succeeded,
        count(*) - count(object) AS failed, count(id) AS processed
    FROM elements
    GROUP BY report_date
), cleansed AS (
    SELECT report_date, [document_id, element_no] AS seq, {{cleansed_fields}}
    FROM elements
    WHERE object IS NOT NULL
), profiles AS (
    SELECT report_date, {{profile_figures}}
    FROM (SELECT *, count(*) OVER (PARTITION BY report_date, country) AS country_rows FROM cleansed)
    GROUP BY report_date
)
SELECT transfers.*, {{profile_or_zeros}}
FROM transfers LEFT JOIN profiles USING (report_date)
