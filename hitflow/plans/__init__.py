"""Multi-step jobs: building a run's tables, storage writers, refresh,
retention, erasure, snapshot replays and the nightly reporting run."""
