"""Models trained on the observation history with Spark MLlib."""
