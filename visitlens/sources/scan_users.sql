-- The profile table, seven columns by name.
SELECT user_id, username, name, age, professional, city, sex
FROM user_info
