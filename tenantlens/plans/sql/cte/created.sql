SELECT DISTINCT response FROM created_pipelines
