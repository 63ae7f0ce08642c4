"""E-commerce event analytics on PySpark, with identical results in batch and streaming."""
