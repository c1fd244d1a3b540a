"""Stored, incremental runs: stage stores, manifests, pending work, refresh and export."""
