"""Run context, end-to-end jobs, one function per named analysis, and their reference SQL."""
