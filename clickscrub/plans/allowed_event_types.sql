-- Events whose event type is exactly on the allow-list.
SELECT * FROM web_events WHERE event_type IN ('cancel', 'purchase', 'cart', 'department', 'home', 'product')
