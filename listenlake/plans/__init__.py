"""Multi-step warehouse jobs: build, full refresh, nightly run and monitoring."""
