-- The whole history, every column unchanged.
SELECT * FROM bus_history
