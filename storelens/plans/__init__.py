"""End-to-end jobs: each reads the tables in a folder and returns a lazy DataFrame."""
