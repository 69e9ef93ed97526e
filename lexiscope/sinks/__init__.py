"""Sinks: CSV hand-off files, checked table replacement and relational (JDBC) export."""
