"""Pacehouse: a Spark warehouse for sports activities.

It extracts activities from landed API pages, stages and validates each batch, publishes it
atomically to production and builds downstream reports and models, in weekly batches or as a stream.

Every job is a function ``job(spark, sf_dir, root=None)`` that returns a DataFrame. ``sf_dir`` is
the read-only source directory containing the input tables. ``root`` is the warehouse directory;
if omitted, a new warehouse is created. Each job's core logic is a function of DataFrames or stored
tables and can be called independently.
"""

__version__ = "0.1.0"
