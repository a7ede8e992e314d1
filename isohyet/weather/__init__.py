"""Weather domain logic shared by the jobs: stations, regions, labels, features and the rain model."""
