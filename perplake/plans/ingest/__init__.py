"""Ingestion jobs that turn collector configs and raw responses into rows, cursors and run reports."""
