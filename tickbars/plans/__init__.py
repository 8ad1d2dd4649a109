"""End-to-end jobs: what runs on a schedule or on demand."""
