"""Reports and dashboard tables built from the production table and the activity feed."""
