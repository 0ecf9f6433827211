"""Ingestion and change data capture on PySpark.

``sources`` reads and writes files, tables and topics, ``functions`` builds column expressions,
``operators`` provides DataFrame transformations, ``streaming`` runs restartable streams, and
``plans`` combines them into predefined jobs.
"""

__version__ = "0.2.0"
