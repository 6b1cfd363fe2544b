SELECT * FROM broken_values
