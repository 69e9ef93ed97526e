"""Sources: declared-schema reads of the raw inputs, the md.ini tree, INI shredding and saved pages."""
