"""DataFrame-to-DataFrame operators of the identity-graph pipeline."""
