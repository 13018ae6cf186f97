"""DataFrame-to-DataFrame operators: cleaning, detail tables, marts, reports, quality, sketches, models."""
