"""loglens: train classifiers on labelled tables and monitor them on keyed event logs, on Spark.

The package is organised by kind of work:

* ``loglens.functions`` - column expressions (cleaning, JSON envelopes, event times, validation).
* ``loglens.sources`` - readers and writers for tables, the topic log, the archive, splits and models.
* ``loglens.operators`` - DataFrame-to-DataFrame building blocks (features, splits, training,
  scoring, metrics, windows, catalog reports).
* ``loglens.plans`` - end-to-end batch jobs composed from the operators, one per report.
* ``loglens.streaming`` - the same jobs as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
