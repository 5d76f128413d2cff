"""Film catalogue ingestion, analytical tables and dashboard datasets."""
