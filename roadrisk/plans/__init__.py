"""End-to-end jobs: each takes a Spark session and an input directory, and returns its result.

Pass `Inputs` instead of a directory to override settings or supply custom CSV or JSON files.
Jobs that write output also take `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`.
"""
