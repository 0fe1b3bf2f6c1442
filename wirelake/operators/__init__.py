"""Table-level operators shared by the jobs: keyed loads, watermarks, ranking, reshaping."""
