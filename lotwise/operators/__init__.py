"""DataFrame-to-DataFrame jobs over stored tables and extracted pages."""
