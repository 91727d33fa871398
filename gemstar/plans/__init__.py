"""End-to-end jobs: the star-schema build, loads, and one runnable job per
query, each taking a Spark session and the folder holding the input tables."""
