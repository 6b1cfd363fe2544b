"""Statistical models of punctuality, trip time, tariffs and volume, fitted on valid events."""
