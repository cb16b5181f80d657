"""Configuration and housekeeping: deployments, sensor definitions and the object store."""
