"""Warehouse targets: stored column types, all-or-nothing appends, merged and incremental tables."""
