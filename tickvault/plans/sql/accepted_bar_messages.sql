-- Accepted bar feed messages projected onto the stored bar columns.
SELECT * FROM ({accepted_bar_feed}) a
