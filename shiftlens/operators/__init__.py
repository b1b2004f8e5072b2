"""DataFrame-to-DataFrame building blocks: profiles, PSI, tests, windows, catalog, metrics, alerts."""
