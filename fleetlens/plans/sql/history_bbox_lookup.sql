-- Stored pings inside the downtown box (edges included), every column unchanged.
SELECT * FROM bus_history
WHERE latitude BETWEEN 41.875 AND 41.890 AND longitude BETWEEN -87.635 AND -87.615
