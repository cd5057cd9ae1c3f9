"""tilegrade: Spark-native data work for grading whole-slide biopsy images.

The package is a set of plain functions over DataFrames and Columns:

* ``sources``    typed readers for label, patient, image, feature, prediction,
                 history and checkpoint-listing tables (Parquet or CSV), and
                 file-level sources: directory listings and raw image files.
* ``functions``  Column builders shared by the operators: repeatable hashing
                 draws, exact distributed ranks, kappa, grading and losses;
                 per-image NumPy helpers used inside Arrow kernels.
* ``operators``  DataFrame -> DataFrame steps: cohort assembly, patient splits,
                 tiling kernels, sampling, pooling, scoring and metrics.
* ``plans``      whole jobs of (spark, root) that read the tables under
                 ``root`` and compose the operators; stores and sinks.
* ``streaming``  Structured Streaming versions of the incremental reports.

``python -m tilegrade QUERY ROOT`` runs any plan function by name.
"""

__version__ = "0.1.0"
