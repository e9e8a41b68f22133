"""The restaurant dimension: current state, change history, audits and entity resolution."""
