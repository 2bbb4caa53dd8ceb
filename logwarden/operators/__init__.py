"""DataFrame operators: requests from lines, client profiles, the isolation forest,
the scaler and autoencoder, thresholds and histograms."""
