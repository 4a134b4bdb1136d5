"""General-purpose topic jobs: logging, timers, schemas, archiving, audits and user-defined functions."""
