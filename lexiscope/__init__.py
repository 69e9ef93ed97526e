"""lexiscope: a PySpark engine for a catalogue of the world's languages and their endangerment.

It turns a tree of INI metadata files, saved knowledge-graph lookups, graph triples and paged
people-group records into validated tables keyed by glottocode and ISO 639-3 code, and reports
diversity, endangerment, preservation and extinction by macroarea and country. Every job is a
DataFrame plan; nothing is collected to the driver.
"""

__all__ = ["session", "schemas"]
