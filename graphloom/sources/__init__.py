"""Table loaders, text line parsers with quarantine, and writers."""
