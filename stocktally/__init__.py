"""stocktally: a PySpark engine for migrating and auditing inventory counts.

Raw stock-count lines are cleaned, validated, resolved to products, costed,
numbered into count sheets and loaded as count facts, with a row-level audit
trail, exception reports and post-load consistency checks.  Two rule sets are
provided: ``strict`` (a line leaves at the first failing stage) and
``lenient`` (every stage runs and errors accumulate).

Layout:

* ``functions``  column expressions (normalisation, parsing, rule evaluation)
* ``sources``    table readers, CSV readers and writers, sinks
* ``operators``  DataFrame-to-DataFrame operators (resolution, costing, numbering,
  audits, maintenance, data-quality checks)
* ``plans``      end-to-end jobs over a folder of tables
* ``streaming``  Structured Streaming variants of the import
"""

__version__ = "0.1.0"
