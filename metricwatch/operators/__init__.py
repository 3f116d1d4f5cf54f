"""DataFrame -> DataFrame operators: rollups, detectors, alerts and audits."""
