"""End-to-end jobs that chain sources, reports and sinks."""
