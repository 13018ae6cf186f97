"""Declared schemas, label texts and model codes, and the risk rules as Column expressions."""
