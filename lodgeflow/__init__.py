"""lodgeflow: a PySpark rental-listings warehouse.

Raw listings exports, API responses and scraped pages go through raw, staging,
core and gold layers as Spark DataFrame and SQL jobs, with quality gates and
published reports. See ``lodgeflow.plans`` for the jobs and reports.
"""
