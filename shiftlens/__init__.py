"""shiftlens: data-drift and model monitoring as Spark DataFrame jobs.

The package compares feature tables and message streams with a fixed baseline
(Population Stability Index and two-sample tests), runs those checks over count
and time windows, trains and scores a random forest with Spark ML, answers
questions about model versions from an append-only event log, and turns metric
samples into alert episodes and notifications.

Layout:
    sources    readers and writers: parquet tables, CSV, messages, drift log, catalog
    functions  column expressions shared by the operators (status bands, draws, labels)
    operators  DataFrame -> DataFrame building blocks (profiles, PSI, tests, windows, ...)
    streaming  Structured Streaming jobs built on the same operators
    plans      end-to-end jobs over a folder of input tables, one per named query
"""

__version__ = "0.1.0"
