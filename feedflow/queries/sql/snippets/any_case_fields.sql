object ->> list_filter(json_keys(object), lambda k: lower(k) = 'id')[1] AS id,
object ->> list_filter(json_keys(object), lambda k: lower(k) = 'first_name')[1] AS first_name,
object ->> list_filter(json_keys(object), lambda k: lower(k) = 'last_name')[1] AS last_name,
object ->> list_filter(json_keys(object), lambda k: lower(k) = 'email')[1] AS email,
object ->> list_filter(json_keys(object), lambda k: lower(k) = 'gender')[1] AS gender,
object ->> list_filter(json_keys(object), lambda k: lower(k) = 'country')[1] AS country,
object ->> list_filter(json_keys(object), lambda k: lower(k) = 'date')[1] AS date,
object ->> list_filter(json_keys(object), lambda k: lower(k) = 'ip_address')[1] AS ip_address
