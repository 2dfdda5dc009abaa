"""Data sources and sinks: lake tables, summary files, databases and the sensor endpoint."""
