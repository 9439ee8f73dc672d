"""Sinks: tables, snapshots, changelogs and message logs."""
