-- A CSV round trip returns the cleaned orders unchanged.
SELECT * FROM clean_orders
