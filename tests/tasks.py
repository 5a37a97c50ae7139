"""Helpers for reading the Spark task metrics collected by the ``recorded_tasks`` fixture."""

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def get_peak_writer_memory(tasks: list[dict]) -> int:
    """Return the highest peak execution memory (bytes used for sorts or aggregations) of any task that wrote rows."""
    return max(
        task["Peak Execution Memory"]
        for task in tasks
        if task["Output Metrics"]["Records Written"]
    )


def count_scanned_rows(tasks: list[dict]) -> int:
    """Return the total number of rows read across all scans."""
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)
