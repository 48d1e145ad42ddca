"""cabflow: batch and streaming trip analytics on Spark.

The package ingests monthly taxi trip files of two services (green street-hail
and yellow cabs), cleans and audits them, loads them into JDBC databases or a
date-partitioned Parquet lake, and models them into a zone dimension and a trip
fact table from which the reports are computed.

Layout:
    functions/  Column -> Column helpers (parsing, codes, keys, names)
    sources/    readers for raw tables, CSV/Parquet files, the lake and the catalog
    operators/  DataFrame -> DataFrame building blocks (cleaning, dedupe, joins)
    sinks/      writers for JDBC, the Parquet lake and catalog tables
    plans/      jobs: models, ingest jobs, quality audits, reports, analytics
    streaming/  Structured Streaming versions of the ingest and report jobs
"""

__version__ = "0.1.0"
