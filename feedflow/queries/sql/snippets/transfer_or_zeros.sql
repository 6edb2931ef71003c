coalesce(published, 0) AS published, coalesce(succeeded, 0) AS succeeded,
coalesce(failed, 0) AS failed, latest_published_at,
coalesce(processed, 0) AS processed, coalesce(processed, 0) > 0 AS etl_started
