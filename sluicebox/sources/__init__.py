"""Readers and writers: CSV, JSON and text files, landing directories, catalog tables and JDBC."""
