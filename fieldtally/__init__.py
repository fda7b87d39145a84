"""Field-sales analytics over public payment disclosures, on Spark.

Packages are organized by pipeline stage: ``sources`` reads files and tables, ``ingest`` cleans disclosures,
``warehouse`` loads and maintains the star schema, and ``reports`` and ``models`` run analytics
on it. ``plans`` composes these into runnable jobs and ``streaming`` runs them on incoming files.

The optional ``llm`` package, which nothing else depends on, prepares text for training language models.
"""

__version__ = "0.2.0"
