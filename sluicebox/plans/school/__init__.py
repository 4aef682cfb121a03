"""Load and reporting jobs for the school database: students, courses and enrollments."""
