"""Model training and scoring jobs for stored offers."""
