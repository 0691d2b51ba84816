"""The analytics jobs.  Each public function takes ``(spark, data_dir, ...)``
or DataFrames and returns a DataFrame; nothing is collected to the driver
except fitted coefficients and other per-model summaries."""
