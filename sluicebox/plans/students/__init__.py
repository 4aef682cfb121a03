"""Student roster jobs: signup inserts, contact updates, duplicate detection and reports."""
