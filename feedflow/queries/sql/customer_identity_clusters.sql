WITH RECURSIVE emails AS (
    SELECT DISTINCT id, lower(trim(email, ' ')) AS email
    FROM customer_records
    WHERE id <> '' AND contains(email, '@')
), spokes AS (
    SELECT id AS a, min(id) OVER (PARTITION BY email) AS b FROM emails
), links AS (
    SELECT a, b FROM spokes UNION SELECT b, a FROM spokes
), reached AS (
    SELECT id, id AS member FROM customer_records WHERE id <> ''
    UNION
    SELECT id, b FROM reached JOIN links ON a = member
)
SELECT id, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id
