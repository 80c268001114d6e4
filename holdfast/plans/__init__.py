"""Multi-stage pipelines that chain jobs and can resume after an interruption."""
