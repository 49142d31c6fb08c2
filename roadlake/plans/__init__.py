"""Ready-made jobs, each a function of the Spark session and the folder holding the input tables."""
