-- Events delivered after their UTC event date, per delivery and event date.
SELECT delivery_date, event_date, CAST(delivery_date - event_date AS INTEGER) AS days_late, count(*) AS rows
FROM (SELECT delivery_date, CAST(timezone('UTC', created_at) AS DATE) AS event_date FROM web_events WHERE created_at IS NOT NULL)
WHERE event_date < delivery_date
GROUP BY delivery_date, event_date
