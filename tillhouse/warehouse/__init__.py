"""Warehouse tables and the jobs that build, load and repair them."""
