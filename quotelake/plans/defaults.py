"""Default run parameters of the registered jobs.

The collection and check jobs depend on a run time. The original notebooks
used the wall clock; here it is an explicit UTC argument so any run can be
repeated. The defaults name the last scheduled run covered by the tables.
"""

# Scheduled run time of the daily collection, and the quality check's "now".
AS_OF = "2027-01-01 06:00:00"
# Last day the coverage check looks at.
COVERAGE_UNTIL = "2026-12-31"
# Span of the windowed appreciation.
WINDOW_START = "2024-01-01 00:00:00"
WINDOW_END = "2025-01-01 00:00:00"
# Range of ingestion batches read as a change feed: after < batch_id <= upto.
BATCHES_AFTER = 99
BATCHES_UPTO = 199
# Number of leaders in the top-k reports.
TOP_K = 1
# Target file count of the compaction.
COMPACT_FILES = 4
