count(*) AS records,
count(DISTINCT id) AS distinct_ids,
count(DISTINCT country) AS distinct_countries,
first(country ORDER BY country_rows DESC, seq) FILTER (country IS NOT NULL)
    AS most_frequent_country,
first(country ORDER BY country_rows, seq) FILTER (country IS NOT NULL) AS least_frequent_country,
count(*) FILTER (gender = 'Male') AS male_count,
count(*) FILTER (gender = 'Female') AS female_count
