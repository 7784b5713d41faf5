"""weatherloom: a PySpark engine for polled weather observations.

The library turns a log of HTTP responses from a current-weather API into a
landing table of JSON documents, a typed staging relation and a star schema,
checks them with declarative quality rules and answers trailing-window city
reports.  Every step is a DataFrame function, so Catalyst plans the work and it
runs the same on a laptop and on a cluster.

Packages:

* ``functions``  column expressions (JSON text leaves, strict casts, keys, calendar)
* ``sources``    tables, hand-off files, seed, HTTP source, JDBC
* ``operators``  response screening, envelope handling, idempotent append,
                 quality rules, searches and audits
* ``plans``      the models, reports and end-to-end jobs built from the operators
* ``streaming``  Structured Streaming versions of ingestion, staging and reports
"""

from weatherloom.session import configure_session, scratch_path

__all__ = ["configure_session", "scratch_path"]
