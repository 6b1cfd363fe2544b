"""Multi-step jobs that ingest messages and build, incrementally load and publish the warehouse."""
