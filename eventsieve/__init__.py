"""Contract validation, dead-letter routing and filtering of JSON error
events on Apache Spark.

Subpackages:

``sources``    reading topics (Kafka or parquet dumps), decoding, sink shapes
``functions``  column builders: strict JSON checks, case folding, contracts
``operators``  validation, routing, windows, launch checks, offsets, reports
``plans``      the job as batch plans and ready-to-run jobs over table folders
``streaming``  the job, running route counts and the tap as streaming queries
"""

__version__ = "0.1.0"
