"""Batch ETL, data-quality gates and reporting on PySpark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
