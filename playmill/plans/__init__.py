"""Warehouse jobs: staging, core, marts, full refresh and incremental updates."""
