"""prepwright: distributed table preparation for machine learning on Spark.

The package profiles tables, diagnoses and repairs missing values, detects and
treats outliers, encodes categories, scales and bins numbers, derives features
and trains baseline classifiers.  Every operator is a DataFrame transformation
(or a small fit job followed by one), so plans stay inside Catalyst and scale
with the cluster.

Layout:

* ``sources``    -- table, CSV and workbook readers.
* ``functions``  -- Column expressions (no jobs): flags, text, dates, bins.
* ``operators``  -- reports and fitted transforms (quantiles, profiling,
  missing values, imputation, outliers, encoding, scaling, neighbours, LOF,
  models).
* ``plans``      -- end-to-end jobs over the domain tables.
* ``streaming``  -- Structured Streaming ingest and monitoring jobs.
"""

__version__ = "0.1.0"
