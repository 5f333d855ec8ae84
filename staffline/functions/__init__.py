"""Row-level column expressions used by the datasets and metric views."""
