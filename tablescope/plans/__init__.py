"""The jobs: reports, audits, counts and loaders built from operators."""
