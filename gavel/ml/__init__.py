"""Model inputs, random-forest training and scoring with Spark MLlib."""
