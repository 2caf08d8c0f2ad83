"""Structured Streaming variants of the strict import."""

from stocktally.streaming.imports import (count_lines_stream, run_outcome_counts, run_stream_import,
                                          stream_current_counts, stream_import_count_files, stream_outcome_counts)

__all__ = ["count_lines_stream", "run_outcome_counts", "run_stream_import", "stream_current_counts",
           "stream_import_count_files", "stream_outcome_counts"]
