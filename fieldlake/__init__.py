"""fieldlake: prepare and audit field-sensor readings with Spark.

Readings arrive as one Parquet file per gateway and day (a *batch*). The
library ingests new batches behind a progress mark, cleans them (exact
repeats, incomplete rows, z-score outliers replaced by the group median),
enriches them (written date, UTC time, daily and rolling averages,
calibration), audits their quality (ranges, missing values, hourly gaps,
coverage) and publishes them as Parquet partitioned by date and sensor.

Every operator is a ``DataFrame -> DataFrame`` function; only the modules in
``sources`` and ``sinks`` touch paths.
"""

__all__ = ["schema", "session"]
