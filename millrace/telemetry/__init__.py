"""Stream worker telemetry: per-worker metrics, fleet reports, consumer lag and liveness."""
