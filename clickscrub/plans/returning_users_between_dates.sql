-- Exact counts; the report estimates them once a date has more users than its summary keeps.
WITH users AS (SELECT DISTINCT delivery_date, user_id FROM web_events),
dates AS (SELECT DISTINCT delivery_date FROM web_events)
SELECT a.delivery_date AS first_date, b.delivery_date AS second_date,
    (SELECT count(*) FROM users x JOIN users y USING (user_id)
     WHERE x.delivery_date = a.delivery_date AND y.delivery_date = b.delivery_date) AS returning_users
FROM dates a JOIN dates b ON a.delivery_date < b.delivery_date
