"""DataFrame operators: response screening, envelope handling, ordered idempotent
appends, quality rules and freshness, searches inside documents, and audits."""
