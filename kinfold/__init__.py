"""Customer mastering on Spark: consolidate source records into one golden record per customer.

``operators`` contains the DataFrame transformations, ``plans`` and ``streaming`` contain the jobs
built from them, and ``sources`` contains the readers and the output warehouse.
"""

__version__ = "0.1.0"
