"""Movie rating jobs: ingestion, profiles, bias baselines, factor models and recommendations."""
