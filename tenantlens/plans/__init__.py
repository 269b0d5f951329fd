"""Jobs: each function takes a SparkSession and the folder holding the exports, runs one
end-to-end computation (reading with declared schemas, writing tables where the job
stores something) and returns the resulting DataFrame."""
