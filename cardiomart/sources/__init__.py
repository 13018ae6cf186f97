"""Readers, sinks and table stores: where data comes from and where each layer is kept."""
