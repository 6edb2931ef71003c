coalesce(records, 0) AS records, coalesce(distinct_ids, 0) AS distinct_ids,
coalesce(distinct_countries, 0) AS distinct_countries,
most_frequent_country, least_frequent_country,
coalesce(male_count, 0) AS male_count, coalesce(female_count, 0) AS female_count
