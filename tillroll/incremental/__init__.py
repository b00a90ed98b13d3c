"""Incremental tables that merge new and late-arriving data without a full rebuild. All updates are idempotent."""
