"""Data-quality checks, repairs, generated keys and identity resolution."""
