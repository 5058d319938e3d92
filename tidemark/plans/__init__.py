"""Jobs: each takes a Spark session and the folder holding the tables (plus any
parameters, with the documented defaults) and returns the result DataFrame."""
