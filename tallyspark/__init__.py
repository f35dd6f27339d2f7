"""Sales analytics for wholesale invoice lines, built on Spark DataFrames.

The package turns raw invoice-line extracts into a clean, enriched ``sales``
table and derives data-quality profiles, audit trails and business reports
(declining accounts, slow high-priced products, return risk, monthly and branch
performance) from it.  Every operator is a lazy ``DataFrame -> DataFrame``
function, so Catalyst plans the whole job and the work scales with the cluster.

Layout:

* ``sources``   -- reading the raw tables under declared schemas, ingest, sinks.
* ``functions`` -- column expressions shared by operators (text, money, rounding).
* ``operators`` -- cleaning, profiling, audit, reports and analytics.
* ``plans``     -- end-to-end jobs that read a data folder and run an operator.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
