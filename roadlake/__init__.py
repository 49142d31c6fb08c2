"""roadlake: Spark jobs that encode, land, audit, reconcile, track and serve vehicle and sensor telemetry feeds."""
