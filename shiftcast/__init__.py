"""shiftcast: demand forecasting and staff planning for many restaurants, on Spark.

The package turns raw order exports into an hourly demand table, learns a shared
forecast model, converts forecasts into staffing schedules, and derives the
rollups, alerts, what-if re-plans and accepted adjustments that planners work
with.  Every operator takes and returns DataFrames and handles all places in one
job; nothing loops over places on the driver.

Layout:

* ``functions`` - column expressions shared by all operators (calendar parts,
  rounding, staffing clamps, epoch conversion, text cleaning).
* ``sources``   - readers for the raw tables and writers for results.
* ``operators`` - the DataFrame operators, one module per area.
* ``plans``     - end-to-end jobs that read a folder of raw tables and return
  (and, where a job publishes, write) their result.
* ``streaming`` - incremental and streaming maintenance of the order state and
  the hourly demand table.
"""

__version__ = "0.1.0"
