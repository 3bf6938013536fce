"""Read-only reports on the rows of monthly files: data quality, key stability, activity and estimates."""
