"""cardiomart: a Spark-native warehouse for cardiovascular examination records.

Layers: ``sources`` (readers, table stores), ``functions`` (schemas, labels,
rule expressions), ``operators`` (cleaning, detail tables, marts, reports,
quality, approximate aggregates, models), ``plans`` (run context, end-to-end
jobs, named analyses) and ``streaming`` (change-feed jobs).
"""

__version__ = "0.1.0"
