"""Tallyhouse: a sales warehouse and customer analytics for invoice lines, on Apache Spark.

Each package builds on the ones before it:

- ``functions``: column expressions and the few NumPy routines that run inside tasks.
- ``operators``: DataFrame transformations and model training.
- ``sources``: I/O for CSV exports, input tables, the warehouse and the model directory.
- ``plans``: batch jobs that read from and write to those sources.
- ``streaming``: streaming jobs that incrementally update stored tables.
- ``queries``: predefined queries over a directory of input tables.
"""

__version__ = "0.1.0"
