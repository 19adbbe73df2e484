"""DataFrame-to-DataFrame operators: event enrichment, session pairing, per-user metrics and reports."""
