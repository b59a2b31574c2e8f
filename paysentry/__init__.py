"""paysentry: payment fraud scoring and monitoring on Apache Spark.

The package turns raw payment messages into stored fraud decisions and answers
monitoring and investigation questions over those decisions.  Everything is a
plain ``DataFrame -> DataFrame`` function, so the same logic runs as a batch
job over stored files and inside Structured Streaming micro-batches.

Sub-packages:

* ``functions`` - column expressions (JSON checks, field coercion, decision rules, UTC time).
* ``operators`` - DataFrame operators (ingest, de-duplication, velocity, scoring, model).
* ``sources``   - readers and writers (tables, message stream, decision table, CSV, dead letters).
* ``plans``     - complete jobs and reports built from the operators.
* ``streaming`` - Structured Streaming versions of the scoring and monitoring jobs.
"""

from paysentry.config import DecisionRules, DEFAULT_RULES

__all__ = ["DecisionRules", "DEFAULT_RULES"]
__version__ = "0.1.0"
