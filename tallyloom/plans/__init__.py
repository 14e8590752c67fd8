"""Jobs and reports.  Each public function takes a SparkSession and the folder
that holds the input tables (``<base>/<table>.parquet``) and returns a
DataFrame; jobs that write files put them in a fresh folder under the shared
checkpoint folder and return what they wrote, read back."""
