"""End-to-end batch jobs: each reads its inputs, writes its outputs and records run metadata."""
