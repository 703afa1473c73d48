"""Multi-stage batch jobs: incremental upkeep and the training run."""
