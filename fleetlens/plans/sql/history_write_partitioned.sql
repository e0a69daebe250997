-- Every history row with its UTC event date.
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM bus_history
