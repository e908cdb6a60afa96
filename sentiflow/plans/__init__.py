"""MLlib pipelines and the end-to-end batch jobs."""
