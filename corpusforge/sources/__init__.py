"""Table readers and corpus sinks."""
