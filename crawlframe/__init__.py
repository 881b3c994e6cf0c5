"""Spark jobs that turn stored web pages and API responses into records, statistics and graphs.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources`` readers and writers.
``plans`` and ``streaming`` compose them into the queries and jobs run by ``python -m crawlframe``.
"""

__version__ = "0.1.0"
