"""Readers: warehouse tables with declared schemas, and raw uploaded CSV lines."""
