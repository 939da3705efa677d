"""Latent factor models for explicit user-item ratings, as Spark DataFrame jobs.

Subpackages:

* ``sources``   - flat and block-format rating files, rating writers, incremental ingest;
* ``functions`` - column expressions (integer parsing, seeded factors, vector arithmetic);
* ``operators`` - rating tables, factor solves, the objective, profiles, sketches, logs;
* ``plans``     - the training job and the jobs built on a trained model;
* ``streaming`` - Structured Streaming versions of the ingest and monitoring jobs.
"""

__version__ = "0.1.0"
