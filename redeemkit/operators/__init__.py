"""DataFrame-to-DataFrame operators: analyses, features, model steps, metrics and feed ingest."""
