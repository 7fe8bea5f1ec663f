"""claimflow: health-insurance eligibility and claims preparation on Spark.

The package turns raw eligibility, medical-claim and pharmacy-claim feeds into
typed, cleansed, member-keyed and grouped tables, and reports over them. Every
step is a ``DataFrame -> DataFrame`` function (or a ``Column`` helper) so jobs
compose with ``df.transform`` and Catalyst plans the whole chain at once.

Sub-packages:

* ``sources``   - raw record scans, layouts, typing and validation, master files
* ``sinks``     - CSV, joined-text and sequence-file writers
* ``functions`` - column expressions: dates, cleansing rules, strings, formats
* ``operators`` - table operators: member ids, lookups, classification,
                  aggregates, reshaping, timeline, reports
* ``plans``     - end-to-end jobs and the named query catalog
* ``streaming`` - Structured Streaming ingestion and running aggregates
"""

from claimflow.params import RunParams

__all__ = ["RunParams"]
