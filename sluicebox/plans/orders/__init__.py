"""Profile incoming CSV order batches and load them into the orders table."""
