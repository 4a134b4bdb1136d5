"""Streaming job execution and idempotent sinks that tolerate batch replays."""
