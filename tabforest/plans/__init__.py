"""The jobs, each a function of the Spark session and the folder of tables."""
