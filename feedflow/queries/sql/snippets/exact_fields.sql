object ->> 'id' AS id, object ->> 'first_name' AS first_name, object ->> 'last_name' AS last_name,
object ->> 'email' AS email, object ->> 'gender' AS gender, object ->> 'ip_address' AS ip_address,
object ->> 'date' AS date, object ->> 'country' AS country
