"""Reusable table operators: validation with quarantine, upserts, surrogate ids, history, sinks."""
