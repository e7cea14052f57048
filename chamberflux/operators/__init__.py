"""DataFrame-to-DataFrame steps of the flux pipeline."""
