"""Load and pivot external passenger manifest CSV files, and train a survival model on them."""
