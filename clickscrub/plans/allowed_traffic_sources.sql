-- Events whose traffic source is exactly on the allow-list.
SELECT * FROM web_events WHERE traffic_source IN ('Organic', 'YouTube', 'Email', 'Adwords', 'Facebook')
