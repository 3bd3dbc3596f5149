"""Table readers, validation and cleaning of raw deliveries, model stores."""
