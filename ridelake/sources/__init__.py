"""Landing-zone feeds, CSV line parsing, file loading and the stored tables."""
